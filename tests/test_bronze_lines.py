"""One rule for bronze lines, whether they come from files, a table or a stream. All lines are made up for the tests."""

import os

from aquaflux.sources.bronze import bronze_file_stream, parse_messages, read_bronze
from tests.conftest import rows_of

QUOTES = '{"event_id": "say \\"5, 6\\" - 7", "hidrometro_id": 12, "cidade": null}'
LINES = {
    '{"event_id":"a","hidrometro_id":12.50,"leitura":{"vazao_lps":-1.0E2,"pressao_psi":"7.0","ph_agua":null}}':
        ("a", "12.50", ("-1.0E2", "7.0", None, None, None)),
    QUOTES: ('say "5, 6" - 7', "12", None),
    ' \t{"event_id": "b", "leitura": null, "n": [1, {"x": -2}]} \r': ("b", None, None),
    '{"event_id": 123456789012345678901234567890.10}': ("123456789012345678901234567890.10", None, None),
    '{"observacao": "' + "long 1 \\\\ text " * 20_000 + '", "event_id": "c"}': ("c", None, None),
    "{}": (None, None, None), "": None, "   ": None, '[{"event_id": "a"}]': None, '{"event_id": "a"} x': None,
    '{"event_id": "a"}{"event_id": "b"}': None, '{"event_id": "a"}, {"event_id": "b"}': None, '{"event_id": "a"}}': None,
    '{"event_id": "a"}]': None, '{"event_id": "Tru': None, "12.50": None, '"text"': None, "null": None, '{"event_id": 01}': None,
}


def test_files_tables_and_streams_give_equal_rows(spark, scratch):
    root = scratch("bronze")
    os.makedirs(f"{root}/2025")
    with open(f"{root}/2025/lines.txt", "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in LINES))
    want = sorted(((None, None, None) if w is None else w for w in LINES.values()), key=repr)
    table = parse_messages(spark.createDataFrame([(line,) for line in LINES], "value string"))
    stream = parse_messages(bronze_file_stream(spark, root)).writeStream.format("memory").queryName("lines").trigger(availableNow=True)
    stream.option("checkpointLocation", scratch("lines")).start().awaitTermination()
    for df in (read_bronze(spark, root), table, spark.table("lines")):
        got = [(r.event_id, r.hidrometro_id, r.leitura and tuple(r.leitura)) for r in df.collect()]
        assert sorted(got, key=repr) == want
        assert rows_of(df.collect()) == rows_of(table.collect())


def test_only_objects_are_flagged(spark):
    df = parse_messages(spark.createDataFrame([(line,) for line in LINES], "value string"), keep=("value",), flag="ok")
    assert {r.value for r in df.where("ok").collect()} == {line for line, want in LINES.items() if want is not None}
