"""Finding short benchmark items inside long documents. Only built-in functions are used.

An item's containment in a document is the share of its distinct word shingles that the document has. Unlike Jaccard
similarity it doesn't fade with the document's length, and a bottom-k MinHash of the item estimates it: the share of
the item's k smallest shingle hashes that the document has (Broder, 1997).

Items are partitioned by size, in powers of two, and each partition is tuned to its largest item (Zhu et al., 2016).
That item may lack only so many shingles, so a signature that is longer by ``SURE_HITS`` is hit at least that often by
any document that contains one of the partition's items. No such pair is missed. A document is sketched by its hashes up
to the largest one in any signature, and the candidates are verified on the shingles themselves.

Shingles and texts pass a bit filter of fixed size before each join. So only likely matches are shuffled, even where
the benchmark is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from civicspark.functions.reuse import compute_once
from civicspark.llm.rows import (
    DOCUMENT_KEY,
    materialize_lookup,
    select_keyed_texts,
    small_side,
    join_findings,
)
from civicspark.operators.joins import join_null_safe
from civicspark.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
GUARANTEED_SIGNATURE_HITS = 3

# A shingle of more items than this is stock phrasing, and enters a signature only for want of others.
_COMMON_SHINGLE_ITEM_THRESHOLD = 8
_BLOOM_WORD_INDEX_BITS = 21
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Each pair of a document and an item (``item_id``, ``text``) with at least ``min_containment``.

    The columns are ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``. Words are
    runs of letters and digits in lower case, so punctuation and spacing don't hide an item. A text with fewer words
    than a shingle, null and empty ones included, matches nothing. Repeated rows give one pair, and other columns are
    ignored.
    """
    items = _with_item_key(items)
    pairs = _find_contained_items(docs, items, shingle_words, min_containment)
    named = pairs.join(items.select("item", "item_id").distinct(), "item")
    return named.selectExpr(
        "doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """The rows, with all their columns, in whose text ``find_contamination`` finds no item."""
    pairs = _find_contained_items(
        docs, _with_item_key(items), shingle_words, min_containment
    )
    marked, n_items = join_findings(
        docs, materialize_lookup(pairs.groupBy(*DOCUMENT_KEY).count())
    )
    return marked.filter(isnull(n_items)).drop(n_items)


def _with_item_key(items: DataFrame) -> DataFrame:
    """Items are searched by ``item``, the hash of their text, so that copies cost nothing."""
    return select_keyed_texts(
        items.select(col("item_id").alias("doc_id"), "text")
    ).toDF("item_id", "item", "text")


def _find_contained_items(
    docs: DataFrame, items: DataFrame, width: int, min_containment: float
) -> DataFrame:
    """``DOCUMENT_KEY``, ``item``, ``n_shingles`` and ``n_shared`` of the verified pairs."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    words = [f"word_{position}" for position in range(width)]
    needed = f"ceil(n_shingles * {min_containment:.9f}BD)"
    item_shingles = materialize(
        _explode_shingles(items.select("item", "text").distinct(), words)
        .distinct()
        .withColumn("n_shingles", count("*").over(Window.partitionBy("item")))
    )
    texts = select_keyed_texts(docs)
    candidates = materialize(
        _find_candidate_pairs(
            _explode_shingles(texts, words),
            materialize(_build_signatures(item_shingles, needed)),
        )
    )

    likely = _apply_bloom_filter(texts, candidates, "text_hash")
    suspects = join_null_safe(
        likely, small_side(candidates.select(*DOCUMENT_KEY)), DOCUMENT_KEY, "left_semi"
    )
    present = _apply_bloom_filter(
        _explode_shingles(suspects, words), item_shingles, "hash"
    )
    wanted = candidates.join(small_side(item_shingles), "item")
    return (
        join_null_safe(wanted, present.distinct(), [*DOCUMENT_KEY, *words], "left_semi")
        .groupBy(*DOCUMENT_KEY, "item", "n_shingles")
        .agg(count("*").alias("n_shared"))
        .filter(f"n_shared >= {needed}")
    )


def _build_signatures(item_shingles: DataFrame, needed: str) -> DataFrame:
    """One row per ``item`` and ``hash`` of its signature, with the ``min_hits`` that a containing document scores."""
    sized = item_shingles.withColumn("size_class", floor(log2("n_shingles")))
    size_classes = sized.groupBy("size_class").agg(
        expr(f"bigint(max(n_shingles - {needed})) AS may_lack")
    )
    stock = (
        sized.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_SHINGLE_ITEM_THRESHOLD)
        .toDF("hash", "n_items")
    )
    smallest_first = Window.partitionBy("item").orderBy(
        asc_nulls_first("n_items"), "hash"
    )
    return (
        # There are at most 63 size classes.
        join_null_safe(
            sized.join(broadcast(size_classes), "size_class"), stock, ["hash"], "left"
        )
        .withColumn("slot", row_number().over(smallest_first))
        .withColumn(
            "length", expr(f"least(n_shingles, may_lack + {GUARANTEED_SIGNATURE_HITS})")
        )
        .filter("slot <= length")
        .selectExpr(
            "item",
            "slot",
            "hash",
            f"bigint(length - (n_shingles - {needed})) AS min_hits",
        )
    )


def _find_candidate_pairs(doc_shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    ceiling = signatures.agg(F.max("hash")).first()[0]
    sketches = doc_shingles.select(*DOCUMENT_KEY, "hash").filter(
        col("hash") <= lit(ceiling)
    )
    return (
        _apply_bloom_filter(sketches, signatures, "hash")
        .join(small_side(signatures), "hash")
        .groupBy(*DOCUMENT_KEY, "item", "min_hits")
        .agg(count_distinct("slot").alias("hits"))
        .filter("hits >= min_hits")
        .select(*DOCUMENT_KEY, "item")
    )


def _apply_bloom_filter(rows: DataFrame, wanted: DataFrame, hashed: str) -> DataFrame:
    """All rows whose column ``hashed`` occurs in ``wanted``, and few others.

    The filter has at most 2^21 words of 64 bits, whatever the size of ``wanted``, so it is safe to broadcast.
    """
    word_no = expr(f"{hashed} & {2**_BLOOM_WORD_INDEX_BITS - 1}")
    bit = f"shiftleft(1L, int(shiftright({hashed}, {_BLOOM_WORD_INDEX_BITS}) & 63))"
    bit_filter = wanted.groupBy(word_no.alias("word_no")).agg(
        expr(f"bit_or({bit}) AS bits")
    )
    probed = rows.withColumn("word_no", word_no).join(broadcast(bit_filter), "word_no")
    return probed.filter(f"bits & {bit} != 0").drop("word_no", "bits")


def _explode_shingles(texts: DataFrame, words: list[str]) -> DataFrame:
    """In place of ``text``, one row per shingle with its words in the columns ``words``, and their ``hash``."""
    others = [name for name in texts.columns if name != "text"]
    n_shingles = greatest(size("words") - (len(words) - 1), lit(0))
    shifted = [
        F.slice("words", position + 1, n_shingles).alias(name)
        for position, name in enumerate(words)
    ]
    return (
        texts.select(
            *others,
            compute_once(
                regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
            ).alias("words"),
        )
        .select(*others, inline(arrays_zip(*shifted)))
        .withColumn("hash", xxhash64(*words))
    )
