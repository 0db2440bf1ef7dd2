"""Import of the survey's CSV files; all rows are made up for the tests."""

import pytest

from tessera.operators.survey import activity_profile, column_profile
from tessera.plans.survey import import_survey
from tessera.sources.headed_csv import read_headed_csv


@pytest.fixture
def files(tmp_path):
    def write(**texts):
        for name, text in texts.items():
            (tmp_path / f"{name}.csv").write_text(text)
        return str(tmp_path)

    return write


def test_each_header_names_the_columns_of_its_file(spark, files):
    path = files(a='id,x,y\n007,1,\n 8 ,2.5,-3\n', b='y,id,x\n4,"say ""hi"", id",5\n,007,1.0\n', c='"id","x","y"\n', d="")
    rows = read_headed_csv(spark, path)
    assert rows.dtypes == [("id", "string"), ("x", "double"), ("y", "double")]
    assert sorted(map(tuple, rows.collect()), key=str) == [(" 8 ", 2.5, -3.0), ("007", 1.0, None), ("007", 1.0, None), ('say "hi", id', 5.0, 4.0)]


@pytest.mark.parametrize("text", ["id,x\n1,two\n", "id,x\n1\n", "id,x\n1,2,3\n", "id,z\n1,2\n"])
def test_faulty_files_are_refused(spark, files, text):
    path = files(a="id,x\n5,6\n", b=text)
    with pytest.raises(Exception, match="(?i)malformed|columns|header"):
        read_headed_csv(spark, path).collect()


def test_import_writes_the_typed_table_and_profiles_it(spark, files, tmp_path):
    path = files(a="id,t1,t2\n1,0,\n2,5,\n", b="id,t1,t2\n1,5,\n")
    found = import_survey(spark, path, f"{tmp_path}/out").orderBy("position").collect()
    assert [tuple(r) for r in found] == [(0, "id", "string", 3, 0, 2, None), (1, "t1", "double", 3, 0, 2, 10.0), (2, "t2", "double", 3, 3, 0, None)]
    assert spark.read.parquet(f"{tmp_path}/out/survey").count() == 3
    empty = column_profile(spark.createDataFrame([], "id string, x double")).collect()
    assert sorted(tuple(r) for r in empty) == [(0, "id", "string", 0, 0, 0, None), (1, "x", "double", 0, 0, 0, None)]


def test_activities_rank_by_mean_minutes_of_the_whole_group(spark):
    rows = [("a", 1.0, 1.0, 30.0, 60.0, 0.0, 10.0), ("b", 1.0, 1.0, 30.0, 0.0, 0.0, 50.0), ("c", 4.0, 2.0, 70.0, 0.0, 9.0, 0.0), ("d", 5.0, 2.0, 70.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, t02 double, t500101 double, t01 double")
    assert sorted(map(tuple, activity_profile(df).collect())) == [
        ("not working", "female", "elder", "t500101", 1, 1, 9.0, 1),
        ("working", "male", "active", "t01", 2, 2, 30.0, 1), ("working", "male", "active", "t02", 2, 1, 30.0, 2)]
