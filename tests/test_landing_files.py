"""Lines landed at given paths. Paths and bodies are made up for the tests."""

import os

import pytest

from aquaflux.sources.landing_files import land_files

SCHEMA = "landing_path string, value string, at int"


def read_all(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.startswith("."):  # checksums
                with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                    found[os.path.relpath(os.path.join(folder, name), root)] = f.read()
    return found


def test_lines_lie_in_their_files_in_order(spark, scratch):
    root = scratch("bronze")
    rows = [(f"2025/0{i % 3 + 1}/b.json", f"línea {i}", -i) for i in range(3000)] + [("top é.json", None, 1), ("top é.json", "a\r", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):  # landing again changes nothing
        land_files(df.repartition(7), root, order="at")
        want = {f"2025/0{m + 1}/b.json": "".join(f"línea {i}\n" for i in reversed(range(m, 3000, 3))) for m in range(3)}
        assert read_all(root) == want | {"top é.json": "\na\r\n"}
    assert not [f for f in os.listdir(root) if f.startswith(".landing")]
    land_files(df.limit(0), root)


@pytest.mark.parametrize("path", [None, "", "../out.json", "a/../../out.json"])
def test_nothing_lands_when_a_path_is_wrong(spark, scratch, path):
    root = scratch("bronze")
    with pytest.raises(Exception, match="not a file under the landing folder"):
        land_files(spark.createDataFrame([("good.json", "x", 1), (path, "y", 2)], SCHEMA), root)
    assert read_all(root) == {} and not os.path.exists(os.path.join(os.path.dirname(root), "out.json"))
