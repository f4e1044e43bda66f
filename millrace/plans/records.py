"""Jobs over small delimited record files: occupations, DNA sequences, songs,
track lists, and the staff/department join.

Input is ``record_lines`` (``folder, file_name, line_no, line``), one row per
raw line; ``folder`` names the kind of file. Every job filters on its folder
first, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import control_trim
from millrace.operators.lines import (
    count_list_items,
    explode_list,
    filter_field_count,
    parse_delimited,
    select_fields,
)
from millrace.operators.keyed import collect_sorted, count_by, top_keys, with_several, with_summary_row
from millrace.operators.relational import join_lookup, union_tagged
from millrace.operators.similar import near_equal_pairs
from millrace.plans.sqlparts import control_trim_sql, line_split_sql
from millrace.session import materialize, new_folder_path
from millrace.sinks import bracket_list, write_key_value_text
from millrace.sources import read_multi, read_table

RECORDS = "record_lines"


def record_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Lines of one kind of record file."""
    lines = read_table(spark, data_dir, RECORDS, ["folder", "file_name", "line_no", "line"])
    return lines.where(F.col("folder") == folder).select("file_name", "line_no", "line")


def line_field_count_filter(
    spark: SparkSession, data_dir: str, folder: str = "songs", sep: str = ",", n: int = 2
) -> DataFrame:
    """Lines of ``folder`` that have exactly ``n`` fields when cut at ``sep``."""
    return filter_field_count(record_files(spark, data_dir, folder), sep, n)


LINE_FIELD_COUNT_FILTER_SQL = f"""
SELECT file_name, line_no, line FROM record_lines
WHERE folder = 'songs' AND len({line_split_sql('line', ',')}) = 2
"""


# --------------------------------------------------------------- occupations


OCCUPATION_FIELDS = [("name", "string"), ("occupation", "string")]


def occupation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupation line with its fields and ``reason`` (null when it has
    the two fields needed, else ``fields``)."""
    lines = record_files(spark, data_dir, "occupations")
    return parse_delimited(lines, ",", OCCUPATION_FIELDS, keep=["file_name", "line_no", "line"], on_bad="keep")


def occupation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``name,occupation`` lines, reordered with the occupation first."""
    valid = occupation_lines(spark, data_dir).where(F.col("reason").isNull())
    return select_fields(
        valid, {"occupation": "occupation", "name": "name", "file_name": "file_name", "line_no": "line_no"}
    )


def occupation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation lines set aside for having fewer than two fields."""
    bad = occupation_lines(spark, data_dir).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "line", "reason")


OCCUPATION_FIELDS_CTE = f"""
occ AS (
  SELECT file_name, line_no, {line_split_sql('line', ',')} AS f
  FROM record_lines WHERE folder = 'occupations'
), valid AS (SELECT file_name, line_no, f[1] AS name, f[2] AS occupation FROM occ WHERE len(f) >= 2)
"""

OCCUPATION_REJECTS_SQL = f"""
SELECT file_name, line_no, line, 'fields' AS reason FROM (
  SELECT file_name, line_no, line, {line_split_sql('line', ',')} AS f
  FROM record_lines WHERE folder = 'occupations'
) WHERE len(f) < 2
"""

OCCUPATION_RECORDS_SQL = f"""
WITH {OCCUPATION_FIELDS_CTE}
SELECT occupation, name, file_name, line_no FROM valid
"""


def occupation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per occupation, the occupation exactly as written."""
    return count_by(occupation_records(spark, data_dir), ["occupation"])


OCCUPATION_COUNT_SQL = f"""
WITH {OCCUPATION_FIELDS_CTE}
SELECT occupation, count(*)::BIGINT AS n FROM valid GROUP BY occupation
"""


def top_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common occupation; ties go to the smallest name by bytes."""
    return top_keys(occupation_count(spark, data_dir), "occupation", "n", 1)


TOP_OCCUPATION_SQL = f"""
WITH {OCCUPATION_FIELDS_CTE}
SELECT occupation, count(*)::BIGINT AS n FROM valid GROUP BY occupation
ORDER BY n DESC, occupation LIMIT 1
"""


def write_occupation_counts(counts: DataFrame, path: str) -> None:
    """Save ``occupation<TAB>n`` lines in occupation order."""
    write_key_value_text(counts, ["occupation"], ["n"], path)


# ------------------------------------------------------------- DNA sequences


def sequence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id sequence`` lines with at least two space-separated fields."""
    lines = record_files(spark, data_dir, "sequences")
    fields = [("user_id", "string"), ("sequence", "string")]
    return parse_delimited(lines, " ", fields, keep=["file_name", "line_no"])


def dna_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding each exactly equal sequence, sorted, repeats kept."""
    records = sequence_records(spark, data_dir)
    groups = collect_sorted(records, "sequence", "user_id", "users")
    return groups.select("sequence", "users", F.size("users").cast("bigint").alias("n"))


SEQUENCES_CTE = f"""
seq AS (
  SELECT {line_split_sql('line', ' ')} AS f FROM record_lines WHERE folder = 'sequences'
), valid AS (SELECT f[1] AS user_id, f[2] AS sequence FROM seq WHERE len(f) >= 2)
"""

DNA_GROUPS_SQL = f"""
WITH {SEQUENCES_CTE}
SELECT sequence, list_sort(list(user_id)) AS users, count(*)::BIGINT AS n
FROM valid GROUP BY sequence
"""


def dna_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row form of :func:`dna_groups`: ``sequence, user_id, copies`` per
    distinct (sequence, user) pair, ``copies`` the lines holding it. Counted
    with partial aggregation and never gathered per sequence, so a sequence
    shared by a third of all users is no harder than any other."""
    return count_by(sequence_records(spark, data_dir), ["sequence", "user_id"], "copies")


DNA_GROUP_MEMBERS_SQL = f"""
WITH {SEQUENCES_CTE}
SELECT sequence, user_id, count(*)::BIGINT AS copies FROM valid GROUP BY sequence, user_id
"""


def shared_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences held by two or more different users."""
    shared = with_several(sequence_records(spark, data_dir), "sequence", "user_id")
    groups = collect_sorted(shared, "sequence", "user_id", "users", distinct=True)
    return groups.select("sequence", "users", F.size("users").cast("bigint").alias("n_users"))


def shared_sequence_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row form of :func:`shared_sequences`: one row per shared sequence and user."""
    return with_several(sequence_records(spark, data_dir), "sequence", "user_id").select("sequence", "user_id").distinct()


SHARED_SEQUENCES_SQL = f"""
WITH {SEQUENCES_CTE}
SELECT sequence, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id)::BIGINT AS n_users
FROM valid GROUP BY sequence HAVING count(DISTINCT user_id) >= 2
"""


def near_equal_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sequences that differ in a tenth of their characters at most, with the users of each.

    Sequences are compared once each, however many users hold them.
    """
    holders = materialize(
        sequence_records(spark, data_dir).groupBy("sequence").agg(F.count_distinct("user_id").alias("users"))
    )
    pairs = near_equal_pairs(holders, "sequence").withColumnsRenamed({"text_a": "sequence_a", "text_b": "sequence_b"})
    for side in "ab":
        pairs = pairs.join(holders.withColumnsRenamed({"sequence": f"sequence_{side}", "users": f"users_{side}"}), f"sequence_{side}")
    return pairs.select("sequence_a", "sequence_b", "distance", "users_a", "users_b")


NEAR_EQUAL_SEQUENCES_SQL = f"""
WITH {SEQUENCES_CTE}, held AS (
  SELECT sequence, count(DISTINCT user_id)::BIGINT AS users FROM valid GROUP BY sequence
)
SELECT a.sequence AS sequence_a, b.sequence AS sequence_b, levenshtein(a.sequence, b.sequence)::INT AS distance,
       a.users AS users_a, b.users AS users_b
FROM held a JOIN held b ON a.sequence < b.sequence
WHERE levenshtein(a.sequence, b.sequence) <= greatest(length(a.sequence), length(b.sequence)) // 10
"""


def write_dna_groups(groups: DataFrame, path: str) -> None:
    """Save ``sequence<TAB>[u1, u2]`` lines in sequence order; refuses an existing path."""
    write_key_value_text(groups, ["sequence"], [bracket_list("users")], path)


def sorted_dna_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DNA groups as sorted text to a new folder and read it back."""
    path = new_folder_path(spark, "dna-groups")
    write_dna_groups(dna_groups(spark, data_dir), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("text_line"))


SORTED_DNA_OUTPUT_SQL = f"""
WITH {SEQUENCES_CTE}
SELECT sequence || chr(9) || '[' || array_to_string(list_sort(list(user_id)), ', ') || ']' AS text_line
FROM valid GROUP BY sequence
"""


# --------------------------------------------------------------------- songs


def songs_from_lines(lines: DataFrame) -> DataFrame:
    """``title,artist`` lines with exactly two fields; the artist trimmed of
    leading and trailing spaces and control characters."""
    fields = [("title", "string"), ("artist", "string")]
    songs = parse_delimited(lines, ",", fields, keep=["file_name", "line_no"], exact=True)
    return songs.select("file_name", "line_no", "title", control_trim("artist").alias("artist"))


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_from_lines(record_files(spark, data_dir, "songs"))


def song_counts(songs: DataFrame) -> DataFrame:
    return count_by(songs, ["artist"])


def artist_song_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per trimmed artist name; repeated titles count each time."""
    return song_counts(song_records(spark, data_dir).select("artist"))


SONGS_CTE = f"""
songs AS (
  SELECT {line_split_sql('line', ',')} AS f FROM record_lines WHERE folder = 'songs'
), valid AS (SELECT f[1] AS title, {control_trim_sql('f[2]')} AS artist FROM songs WHERE len(f) = 2)
"""

ARTIST_SONG_COUNT_SQL = f"""
WITH {SONGS_CTE}
SELECT artist, count(*)::BIGINT AS n FROM valid GROUP BY artist
"""


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist with the most songs; ties go to the smallest name by bytes."""
    return top_keys(artist_song_count(spark, data_dir), "artist", "n", 1)


TOP_ARTIST_SQL = f"""
WITH {SONGS_CTE}
SELECT artist, count(*)::BIGINT AS n FROM valid GROUP BY artist ORDER BY n DESC, artist LIMIT 1
"""


def artist_song_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist rows, then one ``top`` row naming the top artist (no rows on empty input)."""
    counts = materialize(artist_song_count(spark, data_dir))
    top = top_keys(counts, "artist", "n", 1)
    return with_summary_row(counts, "artist", "n", top, group_kind="artist", summary_kind="top")


ARTIST_SONG_REPORT_SQL = f"""
WITH {SONGS_CTE}, counts AS (SELECT artist, count(*)::BIGINT AS n FROM valid GROUP BY artist)
SELECT 'artist' AS row_kind, artist, n FROM counts
UNION ALL
SELECT * FROM (SELECT 'top' AS row_kind, artist, n FROM counts ORDER BY n DESC, artist LIMIT 1)
"""


def titles_with_several_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles recorded under two or more distinct (trimmed) artist names."""
    songs = with_several(song_records(spark, data_dir), "title", "artist")
    groups = collect_sorted(songs, "title", "artist", "artists", distinct=True)
    return groups.select("title", "artists", F.size("artists").cast("bigint").alias("n_artists"))


def ambiguous_title_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row form of :func:`titles_with_several_artists`: one row per such title and artist."""
    return with_several(song_records(spark, data_dir), "title", "artist").select("title", "artist").distinct()


TITLES_WITH_SEVERAL_ARTISTS_SQL = f"""
WITH {SONGS_CTE}
SELECT title, list_sort(list(DISTINCT artist)) AS artists, count(DISTINCT artist)::BIGINT AS n_artists
FROM valid GROUP BY title HAVING count(DISTINCT artist) >= 2
"""


# --------------------------------------------------------------- track lists


def total_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-empty comma-separated items over all track lists (0 if none)."""
    return count_list_items(record_files(spark, data_dir, "tracklists"), ",")


TOTAL_TRACKS_SQL = """
WITH items AS (
  SELECT unnest(string_split(line, ',')) AS item FROM record_lines WHERE folder = 'tracklists'
)
SELECT count(*)::BIGINT AS n FROM items WHERE item <> ''
"""


def tracklist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept track item with its 1-based position in its line."""
    lines = record_files(spark, data_dir, "tracklists")
    return explode_list(lines, ",", keep=["file_name", "line_no"], item="item", position="position")


TRACKLIST_ITEMS_SQL = """
WITH kept AS (
  SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS items
  FROM record_lines WHERE folder = 'tracklists'
)
SELECT file_name, line_no, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
FROM kept
"""


# ------------------------------------------------------ staff and departments


STAFF_FIELDS = [("emp_id", "string"), ("emp_name", "string"), ("dept_id", "string")]
DEPT_FIELDS = [("dept_id", "string"), ("dept_name", "string")]


def staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``empId|empName|deptId`` lines with exactly three fields."""
    lines = record_files(spark, data_dir, "staff")
    return parse_delimited(lines, "|", STAFF_FIELDS, keep=["file_name", "line_no"], exact=True)


def dept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``deptId|deptName`` lines with exactly two fields."""
    lines = record_files(spark, data_dir, "depts")
    return parse_delimited(lines, "|", DEPT_FIELDS, keep=["file_name", "line_no"], exact=True)


def staff_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the name of their department (inner join on the id text).

    The join is planned by Spark: the department side is broadcast when its
    measured size is under the broadcast threshold, and otherwise both sides
    are shuffled; adaptive execution splits a department holding a large
    share of employees into several tasks.
    """
    staff = staff_records(spark, data_dir)
    depts = dept_records(spark, data_dir).select("dept_id", "dept_name")
    return join_lookup(staff, depts, "dept_id").select("emp_id", "emp_name", "dept_name")


def staff_departments_of_files(spark: SparkSession, staff: str, depts: str) -> DataFrame:
    """:func:`staff_department_join` over two folders of text files."""
    read = read_multi(spark, {"staff": (staff, "|", STAFF_FIELDS), "depts": (depts, "|", DEPT_FIELDS)}, exact=True)
    return join_lookup(read["staff"], read["depts"].drop("file_name"), "dept_id").select("emp_id", "emp_name", "dept_name")


STAFF_CTE = f"""
staff AS (
  SELECT file_name, line_no, {line_split_sql('line', '|')} AS f FROM record_lines WHERE folder = 'staff'
), emps AS (
  SELECT file_name, line_no, f[1] AS emp_id, f[2] AS emp_name, f[3] AS dept_id FROM staff WHERE len(f) = 3
), dl AS (
  SELECT file_name, line_no, {line_split_sql('line', '|')} AS f FROM record_lines WHERE folder = 'depts'
), depts AS (
  SELECT file_name, line_no, f[1] AS dept_id, f[2] AS dept_name FROM dl WHERE len(f) = 2
)
"""

STAFF_DEPARTMENT_JOIN_SQL = f"""
WITH {STAFF_CTE}
SELECT e.emp_id, e.emp_name, d.dept_name FROM emps e JOIN depts d ON e.dept_id = d.dept_id
"""


def write_staff_departments(joined: DataFrame, path: str) -> None:
    """Save ``emp_id,emp_name<TAB>dept_name`` lines."""
    write_key_value_text(joined, ["emp_id", "emp_name"], ["dept_name"], path, key_sep=",")


def staff_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employee lines whose department id matches no department line."""
    staff = staff_records(spark, data_dir)
    depts = dept_records(spark, data_dir).select("dept_id")
    return staff.join(depts, "dept_id", "left_anti").select(
        "file_name", "line_no", "emp_id", "emp_name", "dept_id"
    )


STAFF_MISSING_DEPARTMENT_SQL = f"""
WITH {STAFF_CTE}
SELECT file_name, line_no, emp_id, emp_name, dept_id FROM emps e
WHERE NOT EXISTS (SELECT 1 FROM depts d WHERE d.dept_id = e.dept_id)
"""


def staff_dept_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both join inputs as one set of rows, each tagged ``emp`` or ``dept``."""
    tagged = union_tagged(
        {"emp": staff_records(spark, data_dir), "dept": dept_records(spark, data_dir)}
    )
    return tagged.select("tag", "file_name", "line_no", "emp_id", "emp_name", "dept_id", "dept_name")


STAFF_DEPT_TAGGED_SQL = f"""
WITH {STAFF_CTE}
SELECT 'emp' AS tag, file_name, line_no, emp_id, emp_name, dept_id, NULL::VARCHAR AS dept_name FROM emps
UNION ALL
SELECT 'dept', file_name, line_no, NULL, NULL, dept_id, dept_name FROM depts
"""
