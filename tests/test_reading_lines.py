"""Only whole feature lines count as valid."""

from lodforge.sources.cityjson import parse_features


def test_cut_and_trailing_text_is_rejected(spark):
    # A made-up feature, cut at every position and with text behind it.
    line = '{"type":"CityJSONFeature","id":"a","CityObjects":{"a":{"type":"Building","geometry":[]}},"vertices":[[1,2,3]]}'
    broken = [line[:n] for n in range(len(line))] + [line + t for t in ("x", "]", "}", "] y", "} y", " {}", "," + line, ',"b":1')]
    rows = [(str(n), "r", text) for n, text in enumerate([line, f" {line}\n", *broken])]
    df = spark.createDataFrame(rows, "file_name string, run_id string, line string").selectExpr("*", "timestamp'2024-01-01' AS written_at")
    assert {r.file_name for r in parse_features(df).filter("valid").collect()} == {"0", "1"}
