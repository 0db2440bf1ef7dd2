"""Queries over the wide ``survey`` table: validation, hour measures, labels and grouped means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import survey as SV
from tessera.session import output_dir
from tessera.sources.headed_csv import read_headed_csv
from tessera.sources.survey import checked_rows, read_survey as _read, validate_survey
from tessera.tables import table_path


def validated(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return validate_survey(_read(spark, table_path(base_dir, "survey")))


def usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated(spark, base_dir)[1]


def write_checked(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write usable rows once to ``usable`` and all others with their status to ``rejected``; return the statuses."""
    rows = _read(spark, table_path(base_dir, "survey"))
    status, ok = validate_survey(rows)
    ok.write.mode("overwrite").parquet(f"{out}/usable")
    checked_rows(rows).where("status <> 'ok'").drop("_first").write.mode("overwrite").parquet(f"{out}/rejected")
    return status


def read_survey(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per respondent id: n_rows and status (ok, conflict, null_value); the rows are written below ``out_dir``."""
    return write_checked(spark, base_dir, out_dir or output_dir(spark, "read_survey"))


def sum_column_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.sum_column_groups(usable(spark, base_dir))


def recode_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.recode_buckets(usable(spark, base_dir))


def activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.activity_summary(usable(spark, base_dir))


def grouped_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.grouped_means(SV.activity_summary(usable(spark, base_dir)).drop("tucaseid"))


def time_usage_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the survey, write the usable rows, the rejected rows, the per-respondent summary
    and the grouped means (sorted by working, sex, age); return the grouped means."""
    out = out_dir or output_dir(spark, "time_usage")
    write_checked(spark, base_dir, out)
    typed = spark.read.parquet(f"{out}/usable")
    SV.activity_summary(typed).write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary").drop("tucaseid")
    SV.grouped_means(summary).coalesce(1).write.mode("overwrite").parquet(f"{out}/grouped")
    return spark.read.parquet(f"{out}/grouped")


def activity_profile_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each working, sex and age group spends its day on: every activity, ranked by mean minutes."""
    out = out_dir or output_dir(spark, "activity_profile")
    write_checked(spark, base_dir, out)
    SV.activity_profile(spark.read.parquet(f"{out}/usable")).write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


def import_survey(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Import the survey's CSV files below ``csv_path`` into the typed table ``survey`` and profile its columns."""
    out = out_dir or output_dir(spark, "survey_import")
    read_headed_csv(spark, csv_path).write.mode("overwrite").parquet(f"{out}/survey")
    return SV.column_profile(spark.read.parquet(f"{out}/survey"))


_PRIMARY = r"^t(01|03|11|1801|1803)[0-9]*$"
_WORK = r"^t(05|1805)[0-9]*$"
_OTHER = r"^t(02|04|06|07|08|09|10|12|13|14|15|16)[0-9]*$|^t18(0[0246789]|[1-9][0-9])[0-9]*$"

USABLE_SURVEY_CTE = """
dedup AS (SELECT DISTINCT * FROM survey),
ids AS (SELECT tucaseid, count(*) AS n_distinct FROM dedup GROUP BY tucaseid),
complete AS (SELECT tucaseid FROM dedup WHERE telfs IS NOT NULL AND tesex IS NOT NULL AND teage IS NOT NULL
             AND COLUMNS('^t[0-9]+$') IS NOT NULL),
status AS (SELECT n.tucaseid, n.n_rows,
                  CASE WHEN i.n_distinct > 1 THEN 'conflict'
                       WHEN n.tucaseid IN (SELECT tucaseid FROM complete) THEN 'ok' ELSE 'null_value' END AS status
           FROM (SELECT tucaseid, count(*) AS n_rows FROM survey GROUP BY tucaseid) n JOIN ids i USING (tucaseid)),
usable AS (SELECT * FROM dedup WHERE tucaseid IN (SELECT tucaseid FROM status WHERE status = 'ok')),
hours AS (SELECT tucaseid, telfs, tesex, teage,
                 list_sum(list_value(*COLUMNS('""" + _PRIMARY + """'))) / 60.0 AS primaryNeeds,
                 list_sum(list_value(*COLUMNS('""" + _WORK + """'))) / 60.0 AS work,
                 list_sum(list_value(*COLUMNS('""" + _OTHER + """'))) / 60.0 AS other
          FROM usable),
labelled AS (SELECT tucaseid, telfs,
                    CASE WHEN telfs BETWEEN 1 AND 3 THEN 'working' ELSE 'not working' END AS working,
                    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
                    CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                         ELSE 'elder' END AS age, primaryNeeds, work, other
             FROM hours)"""

READ_SURVEY_SQL = f"WITH {USABLE_SURVEY_CTE} SELECT tucaseid, n_rows, status FROM status"
SUM_COLUMN_GROUPS_SQL = f"WITH {USABLE_SURVEY_CTE} SELECT tucaseid, primaryNeeds, work, other FROM hours"
RECODE_BUCKETS_SQL = f"WITH {USABLE_SURVEY_CTE} SELECT tucaseid, working, sex, age FROM labelled"
ACTIVITY_SUMMARY_SQL = (f"WITH {USABLE_SURVEY_CTE} SELECT tucaseid, working, sex, age, primaryNeeds, work, other "
                        "FROM labelled WHERE telfs <= 4")
GROUPED_MEANS_SQL = (f"WITH {USABLE_SURVEY_CTE} SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds, "
                     "round(avg(work), 1) AS work, round(avg(other), 1) AS other FROM labelled WHERE telfs <= 4 "
                     "GROUP BY working, sex, age")
TIME_USAGE_JOB_SQL = GROUPED_MEANS_SQL


def grouped_means_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouped means written as SQL text over the per-respondent summary."""
    return SV.grouped_means_sql(SV.activity_summary(usable(spark, base_dir)).drop("tucaseid"))


def grouped_means_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouped means with the summary record type on the way in and out."""
    return SV.grouped_means_typed(SV.activity_summary(usable(spark, base_dir)).drop("tucaseid"))


GROUPED_MEANS_SQL_SQL = GROUPED_MEANS_SQL
GROUPED_MEANS_TYPED_SQL = GROUPED_MEANS_SQL
ACTIVITY_PROFILE_JOB_SQL = f"""
WITH {USABLE_SURVEY_CTE},
wide AS (SELECT working, sex, age, COLUMNS('^t[0-9]+$') FROM usable JOIN labelled USING (tucaseid) WHERE labelled.telfs <= 4),
done AS (SELECT working, sex, age, activity, count(*) AS n_respondents, count(*) FILTER (WHERE minutes > 0) AS n_doing,
                sum(minutes) / count(*) AS mean_minutes
         FROM (UNPIVOT wide ON COLUMNS('^t[0-9]+$') INTO NAME activity VALUE minutes) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY working, sex, age ORDER BY mean_minutes DESC, activity) AS INTEGER) AS rank
FROM done WHERE n_doing > 0"""
