import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from civicspark.sources.source_store import archive_output

FOLDER = "zone=requests/output_name=a"
OLD_FILES = {"part-0": b"first", "part-1": b"second"}
ARCHIVED_FILES = {
    f"_superseded/load/{FOLDER}/{name}": content for name, content in OLD_FILES.items()
}


@pytest.fixture
def root(tmp_path):
    (tmp_path / "store" / FOLDER).mkdir(parents=True)
    for name, content in OLD_FILES.items():
        (tmp_path / "store" / FOLDER / name).write_bytes(content)
    return tmp_path / "store"


def read_file_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def by_folder(root):
    return LocalFileSystem(), str(root)


def by_file(root):
    return SubTreeFileSystem(str(root.parent), LocalFileSystem()), root.name


@pytest.mark.parametrize("empty", [None, b"no rows"])
@pytest.mark.parametrize("locate", [by_folder, by_file])
def test_archive_output_is_idempotent(root, locate, empty):
    for _ in range(2):
        archive_output(*locate(root), FOLDER, "part-0", "load", empty)
        assert read_file_contents(root) == ARCHIVED_FILES | (
            {f"{FOLDER}/part-00000-empty.parquet": empty} if empty else {}
        )


def test_archive_output_completes_interrupted_move_on_retry(root):
    archive_dir = root / "_superseded" / "load" / FOLDER
    archive_dir.mkdir(parents=True)
    (root / FOLDER / "part-1").rename(archive_dir / "part-1")
    archive_output(*by_file(root), FOLDER, "part-0", "load", None)
    assert read_file_contents(root) == ARCHIVED_FILES
