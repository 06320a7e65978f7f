from civicspark.queries.cleaning import repeated_tickets
from tests.awkward_tables import write_table
from tests.building import make_request
from tests.comparing import collect_rows


def test_corrected_resubmission_of_rejected_ticket_is_not_a_duplicate(spark, tmp_path):
    rows = [
        make_request(area=None),
        make_request(source="b.csv", received="2025-02-01"),
    ]
    write_table(
        tmp_path,
        "request_log",
        [*rows, make_request(source="c.csv", received="2025-03-01")],
    )
    assert collect_rows(repeated_tickets(spark, str(tmp_path))) == [
        ("b.csv", 1, 1, 0, 0.0),
        ("c.csv", 1, 0, 1, 1.0),
    ]
