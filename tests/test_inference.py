"""Column types found from the text of made-up files."""

from starhouse.sources import inference
from starhouse.sources.inference import load_inferred


def test_types_of_shards_and_of_all(spark, tmp_path):
    a, b, out = tmp_path / "a.csv", tmp_path / "b.csv", str(tmp_path / "table")
    a.write_text('i,l,d,t,s,none,e\n1,5,1,2012-07-01 00:00:00,x,,""\n-2,9999999999,2.5e3,2012-02-29 10:00:00, 7,,1\n')
    b.write_text('l,i,d,t,s,none,extra\n7,3000000000,4,2012-07-01,8,,1\n,,,,9,,\n')
    got = {(r.shard, r.column_name): (r.inferred_type, r.united_type, r.non_null_values) for r in load_inferred(spark, {"a": str(a), "b": str(b)}, out).collect()}
    assert got == {
        ("a", "i"): ("int", "bigint", 2), ("a", "l"): ("bigint", "bigint", 2), ("a", "d"): ("double", "double", 2),
        ("a", "t"): ("timestamp", "string", 2), ("a", "s"): ("string", "string", 2), ("a", "none"): (None, "string", 0),
        ("a", "e"): ("string", "string", 2), ("b", "l"): ("int", "bigint", 1), ("b", "i"): ("bigint", "bigint", 1),
        ("b", "d"): ("int", "double", 1), ("b", "t"): ("string", "string", 1), ("b", "s"): ("int", "string", 2),
        ("b", "none"): (None, "string", 0), ("b", "extra"): ("int", "int", 1),
    }
    table = spark.read.parquet(out)
    assert dict(table.dtypes) == {"shard": "string", "i": "bigint", "l": "bigint", "d": "double", "t": "string", "s": "string", "none": "string", "e": "string", "extra": "int"}
    assert sorted((r.shard, r.i or 0, r.s) for r in table.collect()) == [("a", -2, " 7"), ("a", 1, "x"), ("b", 0, "9"), ("b", 3000000000, "8")]


def test_each_file_is_looked_through_for_line_ends_once(spark, tmp_path, monkeypatch):
    paths = {name: str(tmp_path / f"{name}.csv") for name in ("a", "b")}
    for path in paths.values():
        open(path, "w").write("i\n1\n")
    opened, read = [], inference.csv_text
    monkeypatch.setattr(inference, "csv_text", lambda session, path: opened.append(path) or read(session, path))
    load_inferred(spark, paths, str(tmp_path / "table")).collect()
    assert sorted(opened) == sorted(paths.values())


def test_numbers_beyond_64_bits_and_times_beside_numbers(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("huge,mixed,exact\n99999999999999999999,2012-07-01 00:00:00,2012-07-01 00:00:00\n1,5,2012-02-30 00:00:00\n")
    got = {r.column_name: r.inferred_type for r in load_inferred(spark, {"a": str(path)}, str(tmp_path / "table")).collect()}
    assert got == {"huge": "double", "mixed": "string", "exact": "string"}


def test_a_file_without_rows_keeps_its_columns(spark, tmp_path):
    paths = {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.csv")}
    open(paths["a"], "w").write("i,s\n")
    open(paths["b"], "w").write("i\n7\n")
    got = {tuple(r) for r in load_inferred(spark, paths, str(tmp_path / "table")).collect()}
    assert got == {("a", "i", None, "int", 0), ("a", "s", None, "string", 0), ("b", "i", "int", "int", 1)}
