"""Types of columns in files that were made up for the test."""

from tripcraft.sources.column_types import WHOLE, type_conflicts, value_kinds


def test_files_that_widen_a_column_are_named(spark, tmp_path):
    files = {
        "a.csv": "id,Amount,at,note,same\n1,1.5,2020-01-01 10:00:00,x,1\n-2,2.0,,y,2\n",
        "b.csv": "AT,ID,AMOUNT,note,same\n2020-01-02T11:00:00,3.0,n/a,7,3\n2020-02-30 10:00:00,4,4e2,,3\n",
        "c.csv": "id,amount,note\n,8,\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    found = sorted(map(tuple, type_conflicts(value_kinds(spark, f"{tmp_path}/*.csv")).collect()))
    assert found == [
        ("amount", "a.csv", "double", "string", 2), ("amount", "b.csv", "string", "string", 2), ("amount", "c.csv", "bigint", "string", 0),
        ("at", "a.csv", "timestamp", "string", 0), ("at", "b.csv", "string", "string", 1),
        ("id", "a.csv", "bigint", "double", 0), ("id", "b.csv", "double", "double", 1),
        ("note", "a.csv", "string", "string", 2), ("note", "b.csv", "bigint", "string", 0),
    ]


def test_each_value_is_looked_at_once(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,x\n")
    plan = value_kinds(spark, f"{tmp_path}/*.csv")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(WHOLE) == 2
