"""Labelling user questions with topic, intent and sentiment from a text-generation model.

The model is whatever the caller supplies (see ``TextModel``).  Questions already labelled
are dropped *before* any model call, prompts are cut to a fixed length, and replies are
parsed leniently: Markdown fences are stripped and a reply that is not JSON gives NULL
labels rather than an error.  Label rows hold no question text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from pyspark.sql import types as T

from assistlog.functions.calendar import utc_day
from assistlog.functions.json import json_scalar, numbers_as_text, parse_json, with_json
from assistlog.functions.numeric import pct
from assistlog.operators.events import activity_rows, query_events, query_scalar, question_text
from assistlog.schema import ELIDED, INTENTS, LOG_KEY, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS
from assistlog.sources.archive import dedup_logs

MAX_QUESTION_CHARS = 2000

# The fixed instruction that precedes every question.
INSTRUCTION = (
    "You label questions that employees ask an enterprise assistant. "
    "Reply with exactly one line of JSON and nothing else, using the keys "
    '"topic" (one word naming the subject, in the language of the question), '
    f'"intent" (one of {", ".join(INTENTS)}) and '
    f'"sentiment" (one of {", ".join(SENTIMENTS)}).\n'
    "Question: "
)

LABEL_COLUMNS = ["timestamp", "day", "topic", "intent", "sentiment"]


def candidate_rows(raw: DataFrame) -> DataFrame:
    """Questions from raw activity rows, with their log key kept for deduplication.

    The text is the search string when ``request.query`` is a scalar, else the text parts of
    an assistant turn joined with newlines.  NULL and masked (``<elided>``) questions are
    dropped; empty strings stay."""
    payload = F.col("payload")
    text = F.coalesce(query_scalar(payload), question_text(payload))
    return (
        query_events(activity_rows(raw))
        .select(
            "log_name", "timestamp", "insert_id", "receive_timestamp", "day", "json_payload", text.alias("question_text")
        )
        .where(F.col("question_text").isNotNull() & (F.col("question_text") != F.lit(ELIDED)))
    )


def classification_candidates(raw: DataFrame) -> DataFrame:
    """User questions the labelling job may send to the model: timestamp, day, text."""
    return candidate_rows(raw).select("timestamp", "day", "question_text")


def unclassified(candidates: DataFrame, topics: DataFrame) -> DataFrame:
    """Candidates whose timestamp has no stored label, however old the question is.

    The label side is reduced to distinct timestamps first (a partial aggregate), so a
    timestamp stored many times costs one row per partition in the shuffle."""
    known = topics.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return candidates.join(known, "timestamp", "left_anti")


def label_candidates(raw: DataFrame, topics: DataFrame) -> DataFrame:
    """Questions of a labelling run: one row per log key (the first received copy), minus
    questions already labelled.  Those go first; the timestamp is part of the key, so no copy
    of another question is lost, and only new questions are shuffled by key."""
    return dedup_logs(unclassified(candidate_rows(raw), topics), LOG_KEY).select("timestamp", "day", "question_text")


def build_prompts(candidates: DataFrame, max_chars: int = MAX_QUESTION_CHARS, instruction: str = INSTRUCTION) -> DataFrame:
    """The instruction followed by the first ``max_chars`` characters of the question."""
    prompt = F.concat(F.lit(instruction), F.substring("question_text", 1, max_chars))
    return candidates.select("timestamp", "day", prompt.alias("prompt"))


# -- models ------------------------------------------------------------------------------------


class TextModel(Protocol):
    """A text-generation model applied to a frame of prompts.

    ``generate`` returns the input rows plus a string column ``reply``; a NULL reply means
    the call failed and the row will be retried by the next run."""

    def generate(self, prompts: DataFrame, prompt_column: str = "prompt") -> DataFrame: ...


class PandasModel:
    """A Python callable ``fn(prompts, **options) -> replies`` run on executors.

    Each task streams Arrow batches of prompts through ``fn``.  A batch that fails is sent again
    prompt by prompt, each up to ``retries`` times, so one bad prompt loses only its own reply.
    Prompts are spread over one task for every ``prompts_per_task``, or over ``partitions``
    tasks, so a slow endpoint is called concurrently however few bytes the prompts hold."""

    def __init__(
        self,
        fn: Callable[..., Sequence[str | None]],
        batch_size: int = 32,
        retries: int = 2,
        partitions: int | None = None,
        prompts_per_task: int = 500,
        **options,
    ):
        self.fn = fn
        self.batch_size = batch_size
        self.retries = retries
        self.partitions = partitions
        self.prompts_per_task = prompts_per_task
        self.options = options
        self.calls = None

    def generate(self, prompts: DataFrame, prompt_column: str = "prompt") -> DataFrame:
        """Adds ``reply``.  ``self.calls`` counts the prompts sent, summed over tasks."""
        fn, batch_size, retries, options = self.fn, self.batch_size, self.retries, self.options
        self.calls = calls = prompts.sparkSession.sparkContext.accumulator(0)
        schema = T.StructType(prompts.schema.fields + [T.StructField("reply", T.StringType())])

        def ask(texts: list[str]) -> list[str | None] | None:
            calls.add(len(texts))
            try:
                replies = list(fn(texts, **options))
            except Exception:
                return None
            return replies if len(replies) == len(texts) else None

        def ask_alone(text: str) -> str | None:
            for _ in range(retries):
                replies = ask([text])
                if replies is not None:
                    return replies[0]
            return None

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    chunk = batch.iloc[start : start + batch_size].copy()
                    texts = chunk[prompt_column].tolist()
                    replies = ask(texts)
                    chunk["reply"] = [ask_alone(text) for text in texts] if replies is None else replies
                    yield chunk

        partitions = self.partitions or max(1, -(-prompts.count() // self.prompts_per_task))
        return prompts.repartition(partitions).mapInPandas(call, schema)


class RecordedModel:
    """Replays recorded model output: the reply to a prompt is the recorded row with the
    question's timestamp.  A question without a recorded reply is a failed call.

    Useful to rerun the pipeline offline or to backtest a parser on past output.  When a
    timestamp was recorded more than once, the smallest reply is used, so each question
    gets exactly one."""

    def __init__(self, replies: DataFrame):
        self.replies = replies.groupBy("timestamp").agg(F.min("reply").alias("reply"))

    def generate(self, prompts: DataFrame, prompt_column: str = "prompt") -> DataFrame:
        return prompts.join(self.replies, "timestamp", "left")


def generate_text(prompts: DataFrame, model: TextModel) -> DataFrame:
    """One model call per prompt row; other columns pass through."""
    return model.generate(prompts)


# -- parsing -----------------------------------------------------------------------------------

_LEADING_FENCE = r"(?i)\A\s*```(?:json)?"
_TRAILING_FENCE = r"```\s*\z"


def strip_fences(reply: F.Column) -> F.Column:
    """Removes one leading Markdown fence (optional white space, three backticks, an
    optional ``json`` in any case) and one trailing fence with trailing white space."""
    return F.regexp_replace(F.regexp_replace(reply, _LEADING_FENCE, ""), _TRAILING_FENCE, "")


def parse_labels(replies: DataFrame, reply_column: str = "reply", keep: Sequence[str] = ()) -> DataFrame:
    """Topic, intent and sentiment from raw replies, after the columns named in ``keep``.  A reply that does not parse as JSON
    keeps its row with NULL labels; values are not checked against the vocabulary.  Numbers keep
    their spelling."""
    stripped = replies.select(*keep, "timestamp", utc_day("timestamp").alias("day"), strip_fences(F.col(reply_column)).alias("_body"))
    spelled = stripped.withColumn("_body", F.when(parse_json("_body").isNotNull(), numbers_as_text(F.col("_body"))))
    return with_json(spelled, "_body", "_v").select(
        *keep,
        "timestamp",
        "day",
        json_scalar(F.col("_v"), "$.topic").alias("topic"),
        json_scalar(F.col("_v"), "$.intent").alias("intent"),
        json_scalar(F.col("_v"), "$.sentiment").alias("sentiment"),
    )


# -- label views -------------------------------------------------------------------------------


def topic_distribution(topics: DataFrame) -> DataFrame:
    """Label rows per day and topic (topics compared exactly)."""
    return topics.where(F.col("topic").isNotNull()).groupBy("day", "topic").agg(F.count(F.lit(1)).alias("n"))


def intent_distribution(topics: DataFrame) -> DataFrame:
    """Label rows per day and intent, off-vocabulary values included."""
    return topics.where(F.col("intent").isNotNull()).groupBy("day", "intent").agg(F.count(F.lit(1)).alias("n"))


def sentiment_daily(topics: DataFrame) -> DataFrame:
    """Positive, neutral and negative rows per day and the negative share of all rows."""
    s = F.col("sentiment")
    return (
        topics.groupBy("day")
        .agg(
            F.count_if(s == POSITIVE).alias("positive"),
            F.count_if(s == NEUTRAL).alias("neutral"),
            F.count_if(s == NEGATIVE).alias("negative"),
            F.count(F.lit(1)).alias("_all"),
        )
        .withColumn("negative_pct", pct("negative", "_all"))
        .drop("_all")
    )


def classified_rows_recent(topics: DataFrame, n: int = 10) -> DataFrame:
    """Label rows per day for the ``n`` latest days that have any: a health check."""
    return topics.groupBy("day").agg(F.count(F.lit(1)).alias("classified_rows")).orderBy(F.col("day").desc()).limit(n)


def label_with_model(prompts: DataFrame, model: TextModel) -> DataFrame:
    """Each prompt with the model's raw reply and the labels parsed from it."""
    replies = generate_text(prompts, model).withColumn("_body", strip_fences(F.col("reply")))
    parsed = F.col("_v")
    return with_json(replies, "_body", "_v").select(
        "timestamp",
        "day",
        "prompt",
        "reply",
        json_scalar(parsed, "$.topic").alias("topic"),
        json_scalar(parsed, "$.intent").alias("intent"),
        json_scalar(parsed, "$.sentiment").alias("sentiment"),
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_PARTS = "'$.request.query.parts'"

CANDIDATE_ROWS_SQL = f"""{_sql.RAW_ACTIVITY},
rows AS (SELECT row_number() OVER () AS rid, * FROM activity WHERE method IN ('Search', 'StreamAssist')),
parts AS (
  SELECT rid, unnest(json_extract(j, '$.request.query.parts[*]')) AS p,
         generate_subscripts(json_extract(j, '$.request.query.parts[*]'), 1) AS pi
  FROM rows WHERE json_type(j, {_PARTS}) = 'ARRAY'
),
q AS (
  SELECT rid, string_agg({_sql.string('p', '$.text')}, chr(10) ORDER BY pi) AS parts_text
  FROM parts WHERE {_sql.string('p', '$.text')} IS NOT NULL GROUP BY rid
),
c AS (
  SELECT rows.*, coalesce({_sql.scalar('j', '$.request.query')}, q.parts_text) AS question_text
  FROM rows LEFT JOIN q USING (rid)
),
candidates AS (SELECT * FROM c WHERE question_text IS NOT NULL AND question_text <> '<elided>')"""

CLASSIFICATION_CANDIDATES_SQL = f"""{CANDIDATE_ROWS_SQL}
SELECT timestamp, day, question_text FROM candidates"""

UNCLASSIFIED_QUESTIONS_SQL = f"""WITH c AS ({CLASSIFICATION_CANDIDATES_SQL})
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM content_topics t WHERE t.timestamp = c.timestamp)"""

_INSTRUCTION_SQL = INSTRUCTION.replace("'", "''").replace("\n", "' || chr(10) || '")

CLASSIFICATION_PROMPTS_SQL = f"""WITH u AS ({UNCLASSIFIED_QUESTIONS_SQL})
SELECT timestamp, day, '{_INSTRUCTION_SQL}' || substring(question_text, 1, {MAX_QUESTION_CHARS}) AS prompt FROM u"""

STRIPPED_REPLY_SQL = r"regexp_replace(regexp_replace(reply, '^\s*```([jJ][sS][oO][nN])?', ''), '```\s*$', '')"

PARSE_MODEL_REPLIES_SQL = f"""WITH s AS (SELECT timestamp, {STRIPPED_REPLY_SQL} AS body FROM model_replies),
v AS (SELECT timestamp, CASE WHEN json_valid(body) THEN body END AS doc FROM s)
SELECT timestamp, {_sql.day('timestamp')} AS day, {_sql.scalar('doc', '$.topic')} AS topic,
       {_sql.scalar('doc', '$.intent')} AS intent, {_sql.scalar('doc', '$.sentiment')} AS sentiment
FROM v"""

TOPIC_DISTRIBUTION_SQL = """SELECT day, topic, count(*) AS n FROM content_topics WHERE topic IS NOT NULL GROUP BY ALL"""

INTENT_DISTRIBUTION_SQL = """SELECT day, intent, count(*) AS n FROM content_topics WHERE intent IS NOT NULL GROUP BY ALL"""

SENTIMENT_DAILY_SQL = f"""WITH g AS (
  SELECT day, count(*) FILTER (WHERE sentiment = '긍정') AS positive, count(*) FILTER (WHERE sentiment = '중립') AS neutral,
         count(*) FILTER (WHERE sentiment = '부정') AS negative, count(*) AS n
  FROM content_topics GROUP BY day
)
SELECT day, positive, neutral, negative, {_sql.pct('negative', 'n')} AS negative_pct FROM g"""

CLASSIFIED_ROWS_RECENT_SQL = """SELECT day, count(*) AS classified_rows FROM content_topics GROUP BY day ORDER BY day DESC LIMIT 10"""


def question_length_profile(candidates: DataFrame, max_chars: int = MAX_QUESTION_CHARS) -> DataFrame:
    """How long questions are and how many the prompt limit cuts: questions, empty ones,
    mean and greatest length in characters, and those longer than ``max_chars``."""
    n = F.length("question_text")
    return candidates.agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(n == 0).alias("empty_questions"),
        F.avg(n).alias("mean_chars"),
        F.max(n).cast("long").alias("max_chars"),
        F.count_if(n > max_chars).alias("over_limit"),
    ).withColumn("over_limit_pct", pct("over_limit", "questions"))


QUESTION_LENGTH_PROFILE_SQL = f"""WITH c AS ({CLASSIFICATION_CANDIDATES_SQL}),
g AS (SELECT count(*) AS questions, count(*) FILTER (WHERE length(question_text) = 0) AS empty_questions,
             avg(length(question_text)) AS mean_chars, CAST(max(length(question_text)) AS BIGINT) AS max_chars,
             count(*) FILTER (WHERE length(question_text) > {MAX_QUESTION_CHARS}) AS over_limit FROM c)
SELECT questions, empty_questions, mean_chars, max_chars, over_limit, {_sql.pct('over_limit', 'questions')} AS over_limit_pct FROM g"""
