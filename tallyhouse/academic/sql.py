"""DuckDB reference queries for the academic reports. Tests compare the Spark results against these queries."""


def _lookup_join_sql(list_name: str, key: str, title: str) -> str:
    return f"JOIN (SELECT id AS {key}, title AS {title} FROM lookups WHERE list_name = '{list_name}') USING ({key})"


_DIRECTION = _lookup_join_sql("direction", "id_direction", "direction")
_NAME_DIRECTION = _lookup_join_sql("direction", "id_direction", "name_direction")
_LEVEL = _lookup_join_sql("level_of_education", "id_level", "name_level")
_FORM = _lookup_join_sql("types_of_training", "id_type", "name_type")
_BILLIONTHS = "sum((average_score::DECIMAL(27,9) * 1000000000)::HUGEINT)"
_MEAN = f"(sign({_BILLIONTHS}) * ((abs({_BILLIONTHS}) + 5000000 * count(*)) // (10000000 * count(*))))::DOUBLE / 100"

STUDENT_COUNT = "SELECT count(*) AS count_students FROM student"

COUNT_BY_DIRECTION = f"SELECT direction, count(*) AS count_students FROM student {_DIRECTION} GROUP BY ALL"

COUNT_BY_FORM = f"SELECT id_type, name_type, count(*) AS count_students FROM student {_FORM} GROUP BY ALL"

COUNT_BY_LEVEL = f"SELECT id_level, name_level, count(*) AS count_students FROM student {_LEVEL} GROUP BY ALL"

SCORE_STATS_BY_DIRECTION = f"""
SELECT direction, max(average_score) AS max_score, min(average_score) AS min_score, {_MEAN} AS avg_score
FROM student {_DIRECTION} GROUP BY ALL"""

AVG_BY_LEVEL = f"SELECT id_level, name_level, {_MEAN} AS avg_score FROM student {_LEVEL} GROUP BY ALL"

AVG_BY_DIRECTION_LEVEL_FORM = f"""
SELECT direction, name_level, name_type, {_MEAN} AS avg_score FROM student {_DIRECTION} {_LEVEL} {_FORM} GROUP BY ALL"""

ENROLMENT_CUBE = f"""
SELECT grouping(direction, name_level, name_type)::INT AS rolled_up, direction, name_level, name_type,
       count(*) AS count_students, count(*) FILTER (average_score >= 4) AS scholarship_students, {_MEAN} AS avg_score
FROM student {_DIRECTION} {_LEVEL} {_FORM}
GROUP BY CUBE (direction, name_level, name_type) HAVING count(*) > 0"""

GRADE_DISTRIBUTION = """
SELECT CASE WHEN average_score < 3 THEN 'failing' WHEN average_score < 4 THEN 'satisfactory'
            WHEN average_score <> 5 THEN 'good' ELSE 'excellent' END AS category, count(*) AS count_students
FROM student GROUP BY ALL"""

BEST_PER_DIRECTION = f"""
SELECT name_direction, id_student, surname, first_name, average_score FROM student {_NAME_DIRECTION}
QUALIFY row_number() OVER (PARTITION BY name_direction ORDER BY average_score DESC, id_student) = 1"""

BEST_PER_FORM = f"""
SELECT id_student, id_type, name_type, surname, first_name, average_score FROM student {_FORM}
QUALIFY rank() OVER (PARTITION BY id_type ORDER BY average_score DESC) = 1"""

SCHOLARSHIP_TIER = """
SELECT id_student, first_name, surname, average_score,
       CASE WHEN average_score < 3 THEN 'none' WHEN average_score < 4 THEN 'social_only'
            WHEN average_score <> 5 THEN 'standard' ELSE 'increased' END AS tier
FROM student"""

SCHOLARSHIP_SHORTLIST = f"""
SELECT (row_number() OVER (ORDER BY average_score DESC, id_student))::INT AS place,
       id_student, surname, first_name, patronymic, average_score, name_direction, name_type
FROM student {_NAME_DIRECTION} {_FORM}
WHERE name_direction = 'прикладная математика' AND name_type = 'очное' QUALIFY place <= 5"""

SCHOLARSHIP_RANKING = f"""
SELECT id_student, name_direction, name_type, average_score,
       row_number() OVER (study_group ORDER BY average_score DESC, id_student) AS place, place <= 5 AS shortlisted,
       (rank() OVER (study_group ORDER BY average_score) - 1) / count(*) OVER study_group AS share_below
FROM student {_NAME_DIRECTION} {_FORM} WINDOW study_group AS (PARTITION BY name_direction, name_type)"""

SHARED_SURNAME_COUNT = """
SELECT count(*) AS students_with_duplicates FROM (FROM student QUALIFY count(*) OVER (PARTITION BY surname) > 1)"""

FULL_NAMESAKES = """
SELECT surname, first_name, patronymic, count(*) AS count_students FROM student GROUP BY ALL HAVING count(*) > 1"""

SURNAME_COUNTS = "SELECT surname, count(*) AS students FROM student GROUP BY ALL"

NAMESAKE_CLUSTERS = """
WITH RECURSIVE people AS (
    SELECT id_student, id_direction, lower(trim(first_name, ' ')) AS first_name,
           lower(trim(coalesce(patronymic, ''), ' ')) AS patronymic, lower(trim(surname, ' ')) AS surname
    FROM student
), near AS (
    SELECT a.id_student AS longer, b.id_student AS shorter
    FROM people a JOIN people b USING (id_direction, first_name, patronymic)
    WHERE a.id_student <> b.id_student AND (a.surname = b.surname OR list_bool_or(list_transform(
        range(length(a.surname)),
        lambda i: left(a.surname, i) = left(b.surname, i) AND length(a.surname) - length(b.surname) IN (0, 1)
              AND right(a.surname, length(a.surname) - i - 1) = right(b.surname, length(a.surname) - i - 1))))
), links AS (
    SELECT longer AS here, shorter AS there FROM near UNION SELECT shorter, longer FROM near
), reach AS (
    FROM links UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT here AS id_student, min(there) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""
