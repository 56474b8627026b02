"""Screening and read-only execution of ad hoc SQL against the marts.

Screening is a text rule applied to a whole request log at once: strip code
fences, trim, drop trailing semicolons, then reject anything that is not one
SELECT or WITH statement or that names a write or admin keyword, and cap rows
when no limit is written. Accepted text then runs on read-only views of the
marts under a row cap and a time limit.
"""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_LIMIT = 200
TIME_LIMIT_SECONDS = 5.0
WRITTEN_LIMIT = re.compile(r"\blimit\s+\d+\W*$", re.IGNORECASE)
# Write and admin keywords, rejected as whole words in this order.
FORBIDDEN_KEYWORDS = ["insert", "update", "delete", "drop", "alter", "truncate",
                      "grant", "revoke", "create", "exec", "copy", "call"]
# A Spark session has no database role behind the text rule, so statements
# that call into the JVM, run scripts or read files by path are also refused.
ENGINE_ESCAPES = {
    "jvm_call": r"\b(reflect|try_reflect|java_method)\b",
    "script_transform": r"\btransform\b[\s\S]*\busing\b\s*['\"]",
    "path_table": r"\b(parquet|csv|json|orc|text|binaryfile|avro)\s*\.\s*`",
    "file_function": r"\b(read_files|input_file_name)\b",
}

_FENCES = r"(?dm)^```sql\s*|```$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_sql_text(sql):
    s = F.regexp_replace(sql, _FENCES, "")
    s = F.regexp_replace(s, _EDGE_SPACE, "")
    s = F.regexp_replace(s, _EDGE_SPACE, "")
    return F.regexp_replace(s, r";+$", "")


def screen_sql(requests: DataFrame) -> DataFrame:
    """(query_id, accepted, reason, safe_sql) per request, first failing rule wins."""
    text = clean_sql_text(F.col("sql_text"))
    low = F.lower(text)
    reason = F.when(~(low.startswith("select") | low.startswith("with")), F.lit("not_select")) \
        .when(F.instr(text, ";") > 0, F.lit("multiple_statements"))
    for word in FORBIDDEN_KEYWORDS:
        reason = reason.when(low.rlike(rf"(?U)\b{word}\b"), F.lit(f"forbidden:{word}"))
    capped = F.when(F.instr(low, "limit") > 0, text) \
        .otherwise(F.concat(text, F.lit(f" LIMIT {ROW_LIMIT}")))
    return requests.select(
        "query_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), capped).alias("safe_sql"))


def engine_escape(sql: str) -> str | None:
    """The first engine-level escape word in accepted text, if any."""
    import re
    low = sql.lower()
    for name, pattern in ENGINE_ESCAPES.items():
        if re.search(pattern, low):
            return name
    return None


def register_views(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "") -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)


def distinct_names(columns: list[str]) -> list[str]:
    """Column names that differ whatever their case: a repeated one gets the first free number from its place on."""
    low = [name.lower() for name in columns]
    taken = set(low)
    names = []
    for place, name in enumerate(columns, 1):
        if low.count(name.lower()) > 1:
            while f"{name}_{place}".lower() in taken:
                place += 1
            name = f"{name}_{place}"
            taken.add(name.lower())
        names.append(name)
    return names


def _run_one(spark: SparkSession, query_id: int, sql: str, out_path: str, row_limit: int,
             time_limit: float) -> tuple:
    escape = engine_escape(sql)
    if escape:
        return (query_id, "refused", f"engine:{escape}")
    sc = spark.sparkContext
    group = f"adhoc-{uuid.uuid4().hex}"
    # job groups are per thread, so concurrent statements cancel independently
    sc.setJobGroup(group, f"ad hoc query {query_id}", interruptOnCancel=True)
    done, late = threading.Event(), threading.Event()

    def watch() -> None:  # a statement may start further jobs after its limit
        if not done.wait(time_limit):
            late.set()
            while not done.wait(0.2):
                sc.cancelJobGroup(group)

    threading.Thread(target=watch, daemon=True).start()
    try:
        result = spark.sql(sql)
        if not WRITTEN_LIMIT.search(sql):
            result = result.limit(row_limit)
        names = distinct_names(result.columns)
        result = result.toDF(*names)
        rows = result.select(
            F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("row_number"),
            F.to_json(F.struct(*[F.col(f"`{n.replace('`', '``')}`") for n in names]), {"ignoreNullFields": "false"}).alias("row_json"))
        rows.write.mode("overwrite").parquet(f"{out_path}/query_id={query_id}")
        return (query_id, "timeout" if late.is_set() else "ok", None)
    except Exception as exc:
        if late.is_set():
            return (query_id, "timeout", None)
        lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
        return (query_id, "error", (lines[0] if lines else type(exc).__name__)[:300])
    finally:
        done.set()
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_readonly(spark: SparkSession, screened: DataFrame, out_path: str,
                 row_limit: int = ROW_LIMIT, time_limit: float = TIME_LIMIT_SECONDS,
                 parallel: int = 8) -> DataFrame:
    """Run each accepted statement on the registered views and write its rows.

    Results go straight from the executors to `out_path/query_id=<id>` as
    (row_number, row_json); only the statement text and a status pass through
    the driver. Statements run `parallel` at a time as concurrent Spark jobs;
    one exceeding the time limit is cancelled. Returns the per-statement
    status table (query_id, status, error, answer_id), where `answer_id` names
    the folder that holds the rows. A limit written at the end of a statement is
    kept; others get `row_limit`.
    """
    from concurrent.futures import ThreadPoolExecutor

    accepted = screened.where("accepted").select("query_id", "safe_sql")
    # equal statements run once, under the smallest of their ids
    distinct = accepted.groupBy("safe_sql").agg(F.min("query_id").alias("answer_id"))
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(_run_one, spark, r.answer_id, r.safe_sql, out_path, row_limit,
                               time_limit)
                   for r in distinct.toLocalIterator()]
        statuses = [f.result() for f in futures]
    ran = spark.createDataFrame(statuses, "answer_id bigint, status string, error string")
    return (accepted.join(distinct, "safe_sql").join(ran, "answer_id")
            .select("query_id", "status", "error", "answer_id"))
