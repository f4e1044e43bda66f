"""Jobs over the pipe-separated listen log.

Input is ``listen_log`` (``file_name, line_no, landed_at, line``): one row
per raw line of files named ``listens/YYYY-MM-DD/<collector>-<n>.log``, where
the date is the listening day and ``landed_at`` is when the file arrived.
Lines are ``UserId|TrackId|Shared|Radio|Skip`` with header lines, short or
long lines, bad flags and carriage returns mixed in; some files arrive twice.

Two readings of a line are used, as in the jobs they reproduce:

* a *listen* (:func:`listen_lines`) has exactly five fields and is not a
  header; nothing else is checked and the user id is kept as text;
* a *valid listen* (:func:`parse_listen_log`) also has digit-only ids and
  ``0``/``1`` flags, and is typed.

One user holds about a tenth of all lines, so every per-user result is
computed with partial aggregation (each task first reduces its own rows).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import field, is_digits, strip_trailing_cr
from millrace.operators.fields import with_fields
from millrace.operators.keyed import count_by, count_distinct, dealt_by, ranked_top_keys, sorted_roster, total_over
from millrace.plans.sqlparts import line_split_sql, strip_cr_sql
from millrace.session import materialize, new_folder_path
from millrace.sinks import write_partitioned
from millrace.sources import read_table

LISTEN_LOG = "listen_log"
HEADER_USER = "UserId"
_DAY_IN_PATH = "([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def listen_log(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(
        spark, data_dir, LISTEN_LOG, columns or ["file_name", "line_no", "landed_at", "line"]
    )


def listen_date_of(file_name: str = "file_name"):
    """The listening day: the ``YYYY-MM-DD`` folder a file sits in."""
    return F.try_to_date(F.regexp_extract(F.col(file_name), _DAY_IN_PATH, 1), "yyyy-MM-dd")


def _split(df: DataFrame) -> DataFrame:
    return with_fields(df, strip_trailing_cr("line"), "|")


def listen_lines(log: DataFrame) -> DataFrame:
    """Lines with exactly five fields that are not headers: ``user_id``,
    ``track_id`` as written plus the input columns."""
    split = _split(log)
    listens = split.where((F.size("fields") == 5) & (field("fields", 0) != HEADER_USER))
    return listens.select(
        *[c for c in log.columns if c != "line"],
        field("fields", 0).alias("user_id"),
        field("fields", 1).alias("track_id"),
    )


def classify_listen_lines(log: DataFrame) -> DataFrame:
    """Every line with its parse and ``reason``: null for a valid listen,
    ``header``, ``fields`` (not five fields), ``ids`` (ids not all digits) or
    ``flags`` (a flag other than 0 or 1)."""
    split = _split(log)
    f = [field("fields", i) for i in range(5)]
    flag_ok = F.lit(True)
    for flag in f[2:]:
        flag_ok = flag_ok & F.coalesce(flag.isin("0", "1"), F.lit(False))
    reason = (
        F.when(field("fields", 0) == HEADER_USER, F.lit("header"))
        .when(F.size("fields") != 5, F.lit("fields"))
        .when(~(is_digits(f[0]) & is_digits(f[1])), F.lit("ids"))
        .when(~flag_ok, F.lit("flags"))
    )
    return split.select(
        "file_name",
        "line_no",
        listen_date_of().alias("listen_date"),
        "landed_at",
        "line",
        f[0].alias("user_id"),
        f[1].alias("track_id"),
        (f[2] == "1").alias("shared"),
        (f[3] == "1").alias("radio"),
        (f[4] == "1").alias("skip"),
        reason.alias("reason"),
    )


LISTEN_COLUMNS = [
    "file_name", "line_no", "listen_date", "landed_at", "user_id", "track_id", "shared", "radio", "skip",
]


def valid_listens(log: DataFrame) -> DataFrame:
    return classify_listen_lines(log).where(F.col("reason").isNull()).select(*LISTEN_COLUMNS)


def listen_rejects_of(log: DataFrame) -> DataFrame:
    """Quarantine: non-header lines that are not valid listens, with the reason."""
    classified = classify_listen_lines(log)
    bad = classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
    return bad.select("file_name", "line_no", "line", "reason")


def parse_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listen records of every valid line, repeats kept."""
    return valid_listens(listen_log(spark, data_dir))


def listen_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the listen log that do not fit the listen schema, with why."""
    return listen_rejects_of(listen_log(spark, data_dir))


LISTEN_FIELDS_CTE = f"""
raw AS (
  SELECT file_name, line_no, landed_at, {line_split_sql(strip_cr_sql('line'), '|')} AS f FROM listen_log
), listens AS (
  SELECT file_name, line_no, landed_at, f FROM raw WHERE len(f) = 5 AND f[1] <> 'UserId'
), valid AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*$', 1) AS DATE) AS listen_date,
         landed_at, f[1] AS user_id, f[2] AS track_id, f[3] = '1' AS shared, f[4] = '1' AS radio,
         f[5] = '1' AS skip
  FROM listens
  WHERE regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
    AND f[3] IN ('0', '1') AND f[4] IN ('0', '1') AND f[5] IN ('0', '1')
)
"""

LISTEN_REJECTS_SQL = f"""
WITH raw AS (
  SELECT file_name, line_no, line, {line_split_sql(strip_cr_sql('line'), '|')} AS f FROM listen_log
), classified AS (
  SELECT file_name, line_no, line,
         CASE WHEN f[1] = 'UserId' THEN 'header'
              WHEN len(f) <> 5 THEN 'fields'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')) THEN 'ids'
              WHEN NOT (f[3] IN ('0', '1') AND f[4] IN ('0', '1') AND f[5] IN ('0', '1')) THEN 'flags'
         END AS reason
  FROM raw
)
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL AND reason <> 'header'
"""

PARSE_LISTENS_SQL = f"""
WITH {LISTEN_FIELDS_CTE}
SELECT file_name, line_no, listen_date, landed_at, user_id, track_id, shared, radio, skip FROM valid
"""


# ------------------------------------------------------------------ listeners


def unique_listener_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct user texts among listens (one row, 0 when none)."""
    listens = listen_lines(listen_log(spark, data_dir, ["line"]))
    return count_distinct(listens, "user_id")


UNIQUE_LISTENER_COUNT_SQL = f"""
WITH {LISTEN_FIELDS_CTE}
SELECT count(DISTINCT f[1])::BIGINT AS n FROM listens
"""


def write_listener_count(count: DataFrame, path: str) -> None:
    """Save the count as one text line."""
    count.select(F.col("n").cast("string").alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def unique_listener_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: every distinct user text, sorted by bytes, and their number.

    Users are de-duplicated by a distributed aggregation before the one
    remaining list is built; :func:`distinct_listeners` is the row form.
    """
    listens = listen_lines(listen_log(spark, data_dir, ["line"]))
    return sorted_roster(listens, "user_id", "users", "n")


UNIQUE_LISTENER_ROSTER_SQL = f"""
WITH {LISTEN_FIELDS_CTE}, users AS (SELECT DISTINCT f[1] AS user_id FROM listens)
SELECT coalesce(list_sort(list(user_id)), []::VARCHAR[]) AS users, count(user_id)::BIGINT AS n FROM users
"""


def distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct user text with its number of listen lines."""
    listens = listen_lines(listen_log(spark, data_dir, ["line"]))
    return count_by(listens, ["user_id"], "listens")


DISTINCT_LISTENERS_SQL = f"""
WITH {LISTEN_FIELDS_CTE}
SELECT f[1] AS user_id, count(*)::BIGINT AS listens FROM listens GROUP BY 1
"""


def top_listeners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most listens and their share of all listens."""
    listens = listen_lines(listen_log(spark, data_dir, ["line"]))
    per_user = materialize(count_by(listens, ["user_id"], "listens"))
    total = total_over(per_user, F.col("listens"))
    top = ranked_top_keys(per_user, "user_id", "listens", k)
    return top.select("rank", "user_id", "listens", (F.col("listens") / total).alias("share"))


TOP_LISTENERS_SQL = f"""
WITH {LISTEN_FIELDS_CTE}, per_user AS (
  SELECT f[1] AS user_id, count(*)::BIGINT AS listens FROM listens GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY listens DESC, user_id))::INT AS rank, user_id, listens,
       listens / (SELECT sum(listens) FROM per_user) AS share
FROM per_user ORDER BY listens DESC, user_id LIMIT 10
"""


def listener_return_by_day(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    """Per listening day: its distinct listeners, how many of them listen again
    on a later day, and how many within ``within_days`` days.

    Valid listens are first reduced to one row per (user, day), so the window
    that finds each user's next listening day sees at most one row per
    calendar day for a user, however many lines that user has.
    """
    days = parse_listens(spark, data_dir).select("user_id", "listen_date").distinct()
    by_user = Window.partitionBy("user_id").orderBy("listen_date")
    gaps = days.where(F.col("listen_date").isNotNull()).select(
        "listen_date", F.datediff(F.lead("listen_date").over(by_user), F.col("listen_date")).alias("_gap")
    )
    return gaps.groupBy("listen_date").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count("_gap").alias("returned"),
        F.count(F.when(F.col("_gap") <= within_days, F.lit(1))).alias(f"returned_within_{within_days}d"),
    )


LISTENER_RETURN_BY_DAY_SQL = f"""
WITH {LISTEN_FIELDS_CTE}, days AS (
  SELECT DISTINCT user_id, listen_date FROM valid WHERE listen_date IS NOT NULL
), gaps AS (
  SELECT listen_date,
         lead(listen_date) OVER (PARTITION BY user_id ORDER BY listen_date) - listen_date AS gap
  FROM days
)
SELECT listen_date, count(*)::BIGINT AS listeners, count(gap)::BIGINT AS returned,
       count(*) FILTER (WHERE gap <= 7)::BIGINT AS returned_within_7d
FROM gaps GROUP BY listen_date
"""


# --------------------------------------------------------------------- tracks


def listens_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: valid listen lines, distinct listeners and skip rate."""
    listens = parse_listens(spark, data_dir)
    return listens.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_distinct("user_id").alias("listeners"),
        F.avg(F.col("skip").cast("double")).alias("skip_rate"),
    )


LISTENS_PER_TRACK_SQL = f"""
WITH {LISTEN_FIELDS_CTE}
SELECT track_id, count(*)::BIGINT AS listens, count(DISTINCT user_id)::BIGINT AS listeners,
       avg(skip::INT)::DOUBLE AS skip_rate
FROM valid GROUP BY track_id
"""


def top_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks; ties by track id text."""
    per_track = count_by(parse_listens(spark, data_dir).select("track_id"), ["track_id"], "listens")
    return ranked_top_keys(per_track, "track_id", "listens", k)


TOP_TRACKS_SQL = f"""
WITH {LISTEN_FIELDS_CTE}, per_track AS (
  SELECT track_id, count(*)::BIGINT AS listens FROM valid GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY listens DESC, track_id))::INT AS rank, track_id, listens
FROM per_track ORDER BY listens DESC, track_id LIMIT 10
"""


# ---------------------------------------------------------------- delivery


def late_listen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed on a calendar day later than the day after their
    listening day, with their line count and delay in days."""
    log = listen_log(spark, data_dir, ["file_name", "landed_at"])
    per_file = log.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )
    dated = per_file.select(
        "file_name",
        listen_date_of().alias("listen_date"),
        "landed_at",
        "lines",
    ).withColumn("days_late", F.datediff(F.to_date("landed_at"), F.col("listen_date")).cast("int"))
    return dated.where(F.col("days_late") > 1).select(
        "file_name", "listen_date", "landed_at", "days_late", "lines"
    )


LATE_LISTEN_FILES_SQL = """
WITH per_file AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*)::BIGINT AS lines FROM listen_log GROUP BY 1
), dated AS (
  SELECT file_name,
         CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS listen_date,
         landed_at, lines
  FROM per_file
)
SELECT file_name, listen_date, landed_at, (CAST(landed_at AS DATE) - listen_date)::INT AS days_late, lines
FROM dated WHERE CAST(landed_at AS DATE) - listen_date > 1
"""


def redelivered_listen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines (file, line number) present more than once, and whether all
    copies are identical.

    Texts are compared by a 64-bit hash and their length, so the shuffle
    carries no text.
    """
    log = listen_log(spark, data_dir).select(
        "file_name", "line_no", "landed_at", F.xxhash64("line").alias("_hash"), F.length("line").alias("_length")
    )

    def one_value(column: str):
        return F.min(column) == F.max(column)

    per_line = dealt_by(log, "file_name", "line_no").groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        (one_value("landed_at") & one_value("_hash") & one_value("_length")).alias("same"),
    )
    return per_line.where(F.col("copies") > 1)


REDELIVERED_LISTEN_FILES_SQL = """
SELECT file_name, line_no, count(*)::BIGINT AS copies,
       count(DISTINCT (landed_at, line)) = 1 AS same
FROM listen_log GROUP BY 1, 2 HAVING count(*) > 1
"""


def deduplicated_listen_log(log: DataFrame) -> DataFrame:
    """One row per (file, line number): the earliest-landed copy (copies
    landed at the same time are told apart by a hash of the line, so the
    choice never varies between runs)."""
    order = F.struct(F.col("landed_at"), F.xxhash64("line"))
    first = dealt_by(log, "file_name", "line_no").groupBy("file_name", "line_no").agg(
        F.min_by(F.struct("landed_at", "line"), order).alias("_first")
    )
    return first.select("file_name", "line_no", "_first.landed_at", "_first.line")


def deduplicated_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listens with every line once, however often its file was delivered."""
    return valid_listens(deduplicated_listen_log(listen_log(spark, data_dir)))


# --------------------------------------------------------- partitioned write


def write_listens_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid listens to a new folder partitioned by listening day, then
    report each partition read back: rows and distinct users."""
    path = new_folder_path(spark, "listens-by-day")
    write_partitioned(parse_listens(spark, data_dir), ["listen_date"], path)
    written = spark.read.parquet(path)
    return written.groupBy("listen_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


WRITE_LISTENS_BY_DAY_SQL = f"""
WITH {LISTEN_FIELDS_CTE}
SELECT listen_date, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users
FROM valid GROUP BY listen_date
"""


# ------------------------------------------------------------------ sketches

HLL_LG_K = 14


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners from one HyperLogLog sketch (2**14
    registers, about 0.8% standard error), merged across tasks."""
    listens = listen_lines(listen_log(spark, data_dir, ["line"]))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))
    return listens.agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("n_est"))


def daily_listener_sketches(log: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of valid listeners per listening day.

    Sketches are binary values; unioning them (``hll_union_agg``) gives the
    distinct listeners of any set of days or parts of the log without
    re-reading the listens.
    """
    return valid_listens(log).groupBy("listen_date").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("users_sketch")
    )


def approx_listeners_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct valid listeners per listening day."""
    sketches = daily_listener_sketches(listen_log(spark, data_dir))
    return sketches.select(
        "listen_date", F.hll_sketch_estimate("users_sketch").cast("bigint").alias("users_est")
    )


# ------------------------------------------------------------------ skip model


def _flag_cells(listens: DataFrame, *keys: str) -> DataFrame:
    """Sufficient statistics of the skip model: listens and skips per
    (shared, radio) cell - four rows at most, whatever the log size, or four
    per value of ``keys``."""
    return listens.groupBy(
        *keys, F.col("shared").cast("double").alias("shared"), F.col("radio").cast("double").alias("radio")
    ).agg(
        F.count(F.lit(1)).cast("double").alias("listens"),
        F.sum(F.col("skip").cast("double")).alias("skips"),
    )


def fit_skip_model_cells(cells: DataFrame) -> tuple[float, float, float]:
    """Unpenalized logistic regression of skip on shared and radio.

    The model depends on the data only through the cell counts, so it is
    fitted as a grouped binomial model: one row per (shared, radio) cell with
    the skip fraction as response and the cell's listens as weight. This has
    the same maximum-likelihood estimate as fitting every listen, at a fixed
    cost whatever the log size, and is solved by iteratively reweighted least
    squares (Newton's method), which converges in a few passes.
    Returns (intercept, shared, radio).
    """
    grouped = cells.select(
        "shared", "radio", (F.col("skips") / F.col("listens")).alias("label"), F.col("listens").alias("weight")
    ).where(F.col("weight") > 0)
    features = VectorAssembler(inputCols=["shared", "radio"], outputCol="features").transform(grouped)
    model = GeneralizedLinearRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        family="binomial",
        link="logit",
        regParam=0.0,
        maxIter=100,
        tol=1e-12,
    ).fit(features)
    shared, radio = (float(x) for x in model.coefficients)
    return float(model.intercept), shared, radio


def fit_skip_model(listens: DataFrame) -> tuple[float, float, float]:
    """Fit the skip model on listens with boolean ``shared``, ``radio``, ``skip``.

    The four-row cell table is stored first, so the optimizer's iterations do
    not re-read the log.
    """
    return fit_skip_model_cells(materialize(_flag_cells(listens)))


def skip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip log-odds per term, and the observed skip rate where the term applies."""
    listens = parse_listens(spark, data_dir).select("shared", "radio", "skip")
    cells = materialize(_flag_cells(listens))
    intercept, shared, radio = fit_skip_model_cells(cells)
    coefs = spark.createDataFrame(
        [("intercept", intercept), ("shared", shared), ("radio", radio)], "term string, coef double"
    )

    def rate(condition):
        return F.sum(F.when(condition, F.col("skips"))) / F.sum(F.when(condition, F.col("listens")))

    rates = cells.agg(
        rate((F.col("shared") == 0) & (F.col("radio") == 0)).alias("intercept"),
        rate(F.col("shared") == 1).alias("shared"),
        rate(F.col("radio") == 1).alias("radio"),
    ).select(F.expr("stack(3, 'intercept', intercept, 'shared', shared, 'radio', radio) AS (term, skip_rate)"))
    return coefs.join(rates, "term").select("term", "coef", "skip_rate")


def skip_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: the skip rate the model predicts from its mix of shared and
    radio listens, the rate it actually shows, and the difference.

    The log is parsed once, into at most four rows per track; both the model
    and the scores come from those."""
    cells = materialize(_flag_cells(parse_listens(spark, data_dir), "track_id"))
    overall = cells.groupBy("shared", "radio").agg(F.sum("listens").alias("listens"), F.sum("skips").alias("skips"))
    intercept, shared, radio = fit_skip_model_cells(materialize(overall))
    logit = F.lit(intercept) + F.lit(shared) * F.col("shared") + F.lit(radio) * F.col("radio")
    predicted = 1.0 / (1.0 + F.exp(-logit))
    per_track = cells.groupBy("track_id").agg(
        F.sum("listens").cast("bigint").alias("listens"),
        (F.sum(predicted * F.col("listens")) / F.sum("listens")).alias("predicted_skip_rate"),
        (F.sum("skips") / F.sum("listens")).alias("actual_skip_rate"),
    )
    return per_track.withColumn("excess_skip_rate", F.col("actual_skip_rate") - F.col("predicted_skip_rate"))
