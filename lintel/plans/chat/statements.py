"""Replay a chat log: route its turns, then validate and run the untrusted LLM-generated SQL."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import is_blank, without_code_fences
from lintel.operators.frames import create_local_dataframe, materialise
from lintel.plans.lakehouse.gold import GOLD_FACTS, GOLD_TABLES, gold_for_chat
from lintel.session import run_concurrently
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

# The sentinel the LLM returns for small talk, and the response shown to the user in that case.
SMALL_TALK_REPLY = "NOT_A_DATA_QUERY"
WELCOME_MESSAGE = "Welcome! Ask about prices, places or kinds of property, and the answer will come from current listings."

STATEMENTS_TABLE = "chat_statements"
STATEMENTS_PER_PAGE = 256

_QUOTED_PATTERN = r"""\b[rR]'[^']*+'|\b[rR]"[^"]*+"|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`"""
_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_WRITE_PATTERN = (
    r"(?is)\b(?:insert\s+(?:into|overwrite)|delete\s+from|merge\s+(?:into|with)|update\s.*\sset"
    r"|(?:create|replace|drop|alter|truncate)\s+(?:table|view))\b"
)
# Plan nodes that run external programs or arbitrary Java methods.
_CODE_EXECUTION_NODES = (
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
)
# Allowed leaf nodes: the files backing a registered view, literals, and the query's own CTEs.
_ALLOWED_SOURCE_NODES = (
    "LogicalRelation",
    "OneRowRelation",
    "LocalRelation",
    "CTERelationRef",
    "UnionLoopRef",
)
# SQLSTATE classes for lost connections, exhausted resources, cancellation, and system or storage failures.
_TRANSIENT_SQLSTATE_CLASSES = ("08", "53", "57", "58", "HY", "KD")
# Errors without an SQLSTATE that a statement's own expressions can cause.
_EXPRESSION_ERROR_PATTERN = (
    r"java\.(?:lang\.(?!OutOfMemory|Interrupted)|util\.(?!concurrent)|time\.|text\.)"
)


class Refused(Exception):
    """Raised when a statement is not a read-only query."""


class ForeignTable(Exception):
    """Raised when a query reads from a source other than the allowed tables."""


def refusal(statement: Column) -> Column:
    """Return the reason a statement is rejected before it reaches Spark's parser, or null if it passes."""
    stripped_sql = F.regexp_replace(
        statement, f"(?s){_QUOTED_PATTERN}|{_COMMENT_PATTERN}", " "
    )
    return (
        F.when(
            ~statement.rlike(r"(?iU)\A(?:select|with)\b"),
            "it doesn't start with SELECT or WITH",
        )
        .when(stripped_sql.rlike(r";\s*+\S"), "it holds several statements")
        .when(stripped_sql.rlike(_WRITE_PATTERN), "it changes data")
    )


class ReadOnlySql:
    """Read-only Spark SQL over an allowlist of tables, in an isolated session with no access to other views or files."""

    def __init__(self, warehouse: Warehouse, tables: Iterable[str]):
        self.session = warehouse.spark.newSession()
        self.session.conf.set("spark.sql.runSQLOnFiles", False)
        Warehouse(self.session, warehouse.root).register(*tables)

    def query(self, statement: str) -> DataFrame:
        """Validate the statement and return its result as a lazy DataFrame."""
        # Spark runs commands eagerly, so parse first: DESCRIBE QUERY accepts only a single query, and nothing is run.
        self.session._jsparkSession.sessionState().sqlParser().parsePlan(
            f"DESCRIBE QUERY {statement}"
        )
        result = self.session.sql(statement)
        json.loads(
            result._jdf.queryExecution().analyzed().toJSON(),
            object_hook=_validate_plan_node,
        )
        return result


def _validate_plan_node(part: dict) -> dict:
    node_class = part.get("class", "")
    if node_class.endswith(_CODE_EXECUTION_NODES):
        raise Refused("it runs code outside the query")
    if part.get("product-class", "").endswith("AliasIdentifier") and part["qualifier"]:
        raise ForeignTable(f"The table {part['name']} is not on offer.")
    if (
        part.get("num-children") == 0
        and ".expressions." not in node_class
        and not node_class.endswith(_ALLOWED_SOURCE_NODES)
    ):
        raise ForeignTable(f"{node_class.rpartition('.')[2]} is not a table on offer.")
    return part


def _is_transient_error(error: PySparkException | Py4JJavaError) -> bool:
    """Check whether the error's root cause is transient, so that a retry might succeed."""
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(_TRANSIENT_SQLSTATE_CLASSES)
    causes = [error.java_exception]
    while cause := causes[-1].getCause():
        causes.append(cause)
    root_cause = causes[-1].toString()
    sql_state = root_cause.partition("SQLSTATE: ")[2]
    return (
        sql_state.startswith(_TRANSIENT_SQLSTATE_CLASSES)
        if sql_state
        else not re.match(_EXPRESSION_ERROR_PATTERN, root_cause)
    )


def route_turns(questions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assign each turn a ``route``, along with the ``statement`` to run or the ``response`` to return."""
    reply = F.col("reply")
    route = (
        F.when(is_blank("question"), "empty")
        .when(is_blank(reply), "no_reply")
        .when(F.upper(reply) == SMALL_TALK_REPLY, "greeting")
        .otherwise("sql")
    )
    return (
        questions.withColumn("reply", without_code_fences("reply"))
        .withColumn("route", route)
        .select(
            "question_id",
            "route",
            F.when(F.col("route") == "sql", reply).alias("statement"),
            F.when(F.col("route") == "greeting", WELCOME_MESSAGE).alias("response"),
            *keep,
        )
    )


class StatementOutcome(NamedTuple):
    statement: str
    status: str
    error: str | None = None
    columns: list[str] | None = None
    n_rows: int | None = None
    result_folder: str | None = None


_OUTCOME_SCHEMA = "statement string, status string, error string, columns array<string>, n_rows bigint, result_folder string"


def run_statements(routed_turns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run each distinct statement that passes validation against the gold tables, and persist the outcomes.

    Each statement runs as a Spark job and writes its rows to ``result_folder`` as string arrays (``cells``) ordered
    by ``columns``. Outcomes are checkpointed in batches and reused for the same gold version. Cluster or storage
    failures are not recorded as outcomes; they fail the job.
    """
    spark = warehouse.spark
    read_only_sql = ReadOnlySql(warehouse, GOLD_TABLES)
    results_store = warehouse.section(
        f"chat_results/{warehouse.table(GOLD_FACTS).stamp()}"
    )
    outcome_log = results_store.log("chat_outcomes")

    def run_statement(row: Row) -> StatementOutcome:
        result_dir = results_store.path(f"rows/{uuid.uuid4().hex}")
        write_metrics = Observation()
        try:
            result = read_only_sql.query(row.statement)
            column_names = [f"_{position}" for position in range(len(result.columns))]
            cells = result.toDF(*column_names).selectExpr(
                f"array({', '.join(f'string({name})' for name in column_names)}) AS cells"
            )
            cells.observe(write_metrics, F.expr("count(*) AS n")).write.parquet(
                result_dir
            )
        except (Refused, ForeignTable) as reason:
            return StatementOutcome(
                row.statement,
                "refused" if isinstance(reason, Refused) else "failed",
                str(reason),
            )
        except (PySparkException, Py4JJavaError) as error:
            if _is_transient_error(error):
                raise
            return StatementOutcome(row.statement, "failed", str(error))
        return StatementOutcome(
            row.statement,
            "ok",
            None,
            result.columns,
            write_metrics.get["n"],
            result_dir,
        )

    statement_counts = (
        routed_turns.filter("route = 'sql'")
        .groupBy("statement")
        .agg(F.count("*").alias("times_asked"))
    )
    statements = materialise(
        statement_counts.withColumn("refusal", refusal(F.col("statement")))
    )
    outcome_log.append(create_local_dataframe(spark, [], _OUTCOME_SCHEMA), "start")
    pending = statements.filter("refusal IS NULL").join(
        outcome_log.read(), "statement", "left_anti"
    )
    for batch in batched(pending.toLocalIterator(), STATEMENTS_PER_PAGE):
        outcomes = create_local_dataframe(
            spark, run_concurrently(spark, run_statement, batch), _OUTCOME_SCHEMA
        )
        outcome_log.append(outcomes.coalesce(1), uuid.uuid4().hex)
    all_outcomes = statements.join(outcome_log.read(), "statement", "left").fillna(
        "refused", ["status"]
    )
    return warehouse.table(STATEMENTS_TABLE).overwrite(
        all_outcomes.withColumn("error", F.coalesce("error", "refusal")).drop("refusal")
    )


def chat_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged chat turns as empty questions, greetings, unanswered turns or SQL to run."""
    return route_turns(read_table(spark, data_dir, "questions"))


def chat_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chat's logged SQL against the five gold tables, read-only, and report each statement's outcome."""
    outcomes = run_statements(
        chat_route(spark, data_dir), gold_for_chat(data_dir, Warehouse.of(spark))
    )
    return outcomes.select(
        "statement",
        "times_asked",
        "status",
        F.array_size("columns").alias("n_columns"),
        "n_rows",
    )
