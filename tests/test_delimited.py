"""Text dumps, made up for the test."""

from pulsegraph.sources.delimited import read_dump


def test_fields_are_taken_as_they_stand(spark, tmp_path):
    lines = ["1\ta\tb", "2\t\t \"x\\ ", "3\ta\t", "4\ta\tb\t\t", "5\ta\tb\tc", "x\t\u00e9\tN", "", "6", "\t\tz"]
    (tmp_path / "dump.txt").write_text("\n".join(lines), encoding="utf-8")
    got = {tuple(r) for r in read_dump(spark, str(tmp_path), "id bigint, one string, two string").collect()}
    assert got == {(1, "a", "b"), (2, "", ' "x\\ '), (4, "a", "b"), (None, "\u00e9", "N"), (None, "", "z")}
