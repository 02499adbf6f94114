"""Predict which tool (named query) a question needs, using naive Bayes over unigrams and bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    lower,
    size,
    struct,
    when,
    zip_with,
)

from pennyloom.assistant.tools import TOOLS
from pennyloom.functions.text import words
from pennyloom.learning.evaluation import stable
from pennyloom.operators.columns import mark_for_shuffle_reuse
from pennyloom.operators.joins import join_per_group

_SMOOTHING = 0.5

# Every question includes this term, so its weights act as the class prior.
_BIAS_TERM = ""


def _explode_terms(questions: DataFrame) -> DataFrame:
    """Explode the ``wording`` column into one row per distinct ``term``: unigrams, bigrams and the bias term."""
    tokens = col("words")
    bigrams = zip_with(
        tokens,
        F.slice(tokens, 2, size(tokens)),
        lambda left, right: concat_ws(" ", left, right),
    )
    terms = array_distinct(concat(array(lit(_BIAS_TERM)), tokens, bigrams))
    return questions.withColumn("words", words("wording")).withColumn(
        "term", explode(terms)
    )


def train_routing_model(calls: DataFrame) -> DataFrame:
    """Train the routing model, returning one row per term with a log weight column for each tool."""
    tool_counts = (count_if(col("tool_name") == tool).alias(tool) for tool in TOOLS)
    question_counts = mark_for_shuffle_reuse(
        calls.groupBy(lower("question").alias("wording")).agg(*tool_counts)
    )
    sums = [F.sum(tool).alias(tool) for tool in TOOLS]
    calls_per_tool = question_counts.agg(struct(*sums)).scalar()
    term_counts = (
        _explode_terms(question_counts)
        .groupBy("term")
        .agg(*sums)
        .withColumn("calls", calls_per_tool)
    )

    def compute_log_weight(tool: str) -> Column:
        denominator = when(col("term") == _BIAS_TERM, 1).otherwise(
            col("calls")[tool] + 2 * _SMOOTHING
        )
        return stable(log((col(tool) + _SMOOTHING) / denominator)).alias(tool)

    return term_counts.select("term", *map(compute_log_weight, TOOLS))


def route_questions(model: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``predicted_tool`` and ``confidence`` to rows with a ``question``. Unseen terms are ignored."""
    normalized = calls.withColumn("wording", lower("question"))
    term_weights = _explode_terms(normalized.select("wording").distinct()).join(
        model, "term"
    )
    totals = term_weights.groupBy("wording").agg(
        array(*(F.sum(tool).cast("double") for tool in TOOLS)).alias("scores")
    )

    scores = coalesce("scores", array_repeat(lit(0.0), len(TOOLS)))
    max_score = array_max(scores)
    return join_per_group(normalized, totals, ["wording"], "left").select(
        *calls.columns,
        element_at(
            lit(list(TOOLS)), array_position(scores, max_score).cast("int")
        ).alias("predicted_tool"),
        (
            1
            / aggregate(
                scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
            )
        ).alias("confidence"),
    )
