"""Joins among people, graduate programs, member statuses, professors and departments.

Null join keys never match, and duplicate program or department rows produce duplicate matches.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, expr

from tallyframe.datasets.tables import read_table
from tallyframe.operators import joins
from tallyframe.sources.catalog import temporary_view

PERSON_TO_PROGRAM = {"graduate_program": "program_id"}
PROGRAM_TO_PERSON = {"program_id": "graduate_program"}

# A doctorate requires at least two statuses; any other degree requires at least one.
MIN_STATUS_COUNT_CONDITION = (
    "array_size(status_codes) >= if(degree = 'Doctorate', 2, 1)"
)


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _read_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_people(spark, data_dir).select(
        "person_id", "person_name", "graduate_program"
    )


def _read_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graduate_programs")


def _read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_statuses")


def people_programs_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join people to their graduate programs, keeping a single join key column."""
    programs = _read_programs(spark, data_dir).withColumnsRenamed(PROGRAM_TO_PERSON)
    return joins.join_tables(
        _read_enrolments(spark, data_dir), programs, ["graduate_program"]
    )


PEOPLE_PROGRAMS_INNER_SQL = """
    SELECT person_id, person_name, graduate_program, degree, department, school
    FROM people JOIN graduate_programs ON graduate_program = program_id
"""


def people_programs_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join people to their graduate programs."""
    people = _read_enrolments(spark, data_dir)
    programs = _read_programs(spark, data_dir)
    return joins.join_tables(people, programs, PERSON_TO_PROGRAM, "left").drop(
        "program_id"
    )


PEOPLE_PROGRAMS_LEFT_SQL = """
    SELECT person_id, person_name, graduate_program, degree, department, school
    FROM people LEFT JOIN graduate_programs ON graduate_program = program_id
"""


def people_programs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join people and programs, with ``match_kind`` indicating which sides are present."""
    return _join_with_match_kind(
        _read_enrolments(spark, data_dir), _read_programs(spark, data_dir), "full"
    )


def _join_with_match_kind(
    people: DataFrame, programs: DataFrame, how: str, condition: Column | None = None
) -> DataFrame:
    joined = joins.join_tables(
        people,
        programs,
        PERSON_TO_PROGRAM,
        how,
        condition=condition,
        indicator="match_kind",
    )
    result = joined.replace(
        {"left_only": "person_only", "right_only": "program_only"},
        subset=["match_kind"],
    )
    return result.select("match_kind", *people.columns, *programs.columns)


PEOPLE_PROGRAMS_FULL_SQL = """
    SELECT CASE WHEN person_id IS NULL THEN 'program_only' WHEN listed THEN 'both' ELSE 'person_only' END
           AS match_kind, person_id, person_name, graduate_program, program_id, degree, department, school
    FROM people FULL JOIN (SELECT *, true AS listed FROM graduate_programs) ON graduate_program = program_id
"""


def people_programs_on_condition(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str = MIN_STATUS_COUNT_CONDITION,
    how: str = "full",
) -> DataFrame:
    """Join people to programs on the program ID and an additional predicate.

    ``condition`` is a Column or SQL expression over both tables, and defaults to the degree's minimum
    status count. ``how`` is the join type; the default keeps unmatched rows from both sides.
    """
    people = _read_people(spark, data_dir).select(
        "person_id", "graduate_program", "status_codes"
    )
    predicate = expr(condition) if isinstance(condition, str) else condition
    return _join_with_match_kind(
        people, _read_programs(spark, data_dir), how, predicate
    )


PEOPLE_PROGRAMS_ON_CONDITION_SQL = """
    SELECT CASE WHEN person_id IS NULL THEN 'program_only' WHEN listed THEN 'both' ELSE 'person_only' END
           AS match_kind, person_id, graduate_program, status_codes, program_id, degree, department, school
    FROM people FULL JOIN (SELECT *, true AS listed FROM graduate_programs)
    ON graduate_program = program_id AND len(status_codes) >= if(degree = 'Doctorate', 2, 1)
"""


def programs_people_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join people to programs. An unmatched program appears once, with null person columns."""
    people = _read_enrolments(spark, data_dir)
    programs = _read_programs(spark, data_dir)
    joined = joins.join_tables(people, programs, PERSON_TO_PROGRAM, "right")
    return joined.select(*programs.columns, "person_id", "person_name")


PROGRAMS_PEOPLE_OUTER_SQL = """
    SELECT graduate_programs.*, person_id, person_name
    FROM graduate_programs LEFT JOIN people ON graduate_program = program_id
"""


def programs_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graduate programs with at least one enrolment."""
    return joins.semi_join(
        _read_programs(spark, data_dir),
        _read_people(spark, data_dir),
        PROGRAM_TO_PERSON,
    )


PROGRAMS_WITH_PEOPLE_SQL = (
    "FROM graduate_programs SEMI JOIN people ON graduate_program = program_id"
)


def programs_without_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graduate programs with no enrolments, including those with a null ID."""
    return joins.anti_join(
        _read_programs(spark, data_dir),
        _read_people(spark, data_dir),
        PROGRAM_TO_PERSON,
    )


PROGRAMS_WITHOUT_PEOPLE_SQL = (
    "FROM graduate_programs ANTI JOIN people ON graduate_program = program_id"
)


def people_program_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people to their programs, returning each side as a struct column."""
    people = _read_people(spark, data_dir)
    programs = _read_programs(spark, data_dir)
    return joins.join_as_structs(
        people, programs, PERSON_TO_PROGRAM, ("person", "program")
    )


PEOPLE_PROGRAM_PAIRS_SQL = """
    SELECT person, program
    FROM people AS person JOIN graduate_programs AS program ON graduate_program = program_id
"""


def program_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join graduate programs with the small member status lookup table."""
    return joins.cross_join_codes(
        _read_programs(spark, data_dir), _read_statuses(spark, data_dir)
    )


PROGRAM_STATUS_GRID_SQL = "FROM graduate_programs, member_statuses"


def people_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people to each status in their ``status_codes`` array. A repeated code produces one row."""
    people = _read_people(spark, data_dir).drop("graduate_program")
    return joins.join_on_array_contains(
        people, "status_codes", _read_statuses(spark, data_dir), "status_code"
    )


PEOPLE_STATUSES_SQL = """
    SELECT person_id, person_name, status_code, status_name
    FROM people JOIN member_statuses ON list_contains(status_codes, status_code)
"""


def people_holding_status(
    spark: SparkSession, data_dir: str, status_code: int = 191
) -> DataFrame:
    """Return people whose ``status_codes`` array contains ``status_code``."""
    matching_people = _read_people(spark, data_dir).filter(
        array_contains("status_codes", status_code)
    )
    return matching_people.select("person_id", "person_name")


PEOPLE_HOLDING_STATUS_SQL = (
    "SELECT person_id, person_name FROM people WHERE list_contains(status_codes, 191)"
)


def people_status_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person's status codes to status names, defaulting to ``unknown``."""
    people = _read_people(spark, data_dir)
    statuses = _read_statuses(spark, data_dir)
    translated = joins.translate_codes(
        people, "person_id", "status_codes", statuses, "unknown"
    )
    return translated.withColumnRenamed("status_codes", "status_names")


PEOPLE_STATUS_NAMES_SQL = """
    SELECT person_id,
           list_transform(status_codes, lambda code: coalesce(titles[code], 'unknown')) AS status_names
    FROM people, (SELECT map(list(status_code), list(status_name)) AS titles FROM member_statuses)
"""


def professors_departments_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural join professors to departments on their shared column names."""
    professors = read_table(spark, data_dir, "professors")
    return joins.natural_join(professors, read_table(spark, data_dir, "departments"))


PROFESSORS_DEPARTMENTS_NATURAL_SQL = """
    SELECT department, user_id, first_name, created_date FROM professors NATURAL JOIN departments
"""

_PROFESSORS_IN_NEW_DEPARTMENTS_QUERY = """
    SELECT user_id, department, first_name FROM IDENTIFIER(:professors)
    WHERE department IN (SELECT department FROM IDENTIFIER(:departments) WHERE created_date >= :since)
"""


def find_professors_in_new_departments_in_sql(
    spark: SparkSession,
    professors_table: str,
    departments_table: str,
    since: datetime.date,
) -> DataFrame:
    """Run the :func:`professors_in_new_departments` SQL query against the named tables or views."""
    parameters = {
        "professors": professors_table,
        "departments": departments_table,
        "since": since,
    }
    return spark.sql(_PROFESSORS_IN_NEW_DEPARTMENTS_QUERY, parameters)


def professors_in_new_departments(
    spark: SparkSession, data_dir: str, since: datetime.date = datetime.date(2016, 1, 1)
) -> DataFrame:
    """Return professors whose department was created or re-created on or after ``since``."""
    with (
        temporary_view(read_table(spark, data_dir, "professors")) as professors_view,
        temporary_view(read_table(spark, data_dir, "departments")) as departments_view,
    ):
        return find_professors_in_new_departments_in_sql(
            spark, professors_view, departments_view, since
        )


PROFESSORS_IN_NEW_DEPARTMENTS_SQL = """
    FROM professors SEMI JOIN (FROM departments WHERE created_date >= '2016-01-01') USING (department)
"""
