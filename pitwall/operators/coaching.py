"""Coaching reports for comparisons: from a language model when one is given, else offline.

A model client is named as ``module:function``; the function takes a list of prompts and returns a list
of report texts.  It runs on the executors in Arrow batches of prompts, so
requests are sent in parallel and nothing passes through the driver.  A
failed call gives that request an ``error`` status instead of failing the
batch.

Without a client, the report is written from the comparison metrics by
built-in rules, entirely in Spark: one line per metric saying which lap is
higher and by how much, grouped into rider, machine and team sections.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import fixed
from pitwall.operators.compare import display_labels

REPORT_SCHEMA = "request_id bigint, report string, source string, status string"

RIDER_METRICS = ("Speed_kmh", "Throttle_pct", "Lean_Angle", "RPM")
MACHINE_METRICS = ("LAF1", "PBKF", "GYPIAN", "TRQPCTRD", "SLIP", "max_decel")


def _load(path: str):
    module, name = path.split(":", 1)
    return getattr(importlib.import_module(module), name)


def model_reports(prompts: DataFrame, client: str, batch_size: int = 16) -> DataFrame:
    """Send each prompt to the model named by ``client``; one report row per request.

    If a call for several prompts fails, each is sent again on its own, so one bad
    prompt costs no other request its report.
    """

    def answered(generate: Callable, prompts: list[str]) -> list[tuple[str | None, str]]:
        try:
            return [(text, "ok") for text in generate(prompts)]
        except Exception as err:  # a failed call marks its request, the job goes on
            if len(prompts) == 1:
                return [(None, f"error: {type(err).__name__}")]
            return [answered(generate, [prompt])[0] for prompt in prompts]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = _load(client)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start:start + batch_size]
                texts, status = zip(*answered(generate, part["prompt"].tolist()), strict=True)
                yield pd.DataFrame(
                    {"request_id": part["request_id"], "report": texts, "source": "model", "status": status}
                )

    return prompts.select("request_id", "prompt").mapInPandas(call, REPORT_SCHEMA)


def _line(label_a: Column, label_b: Column) -> Column:
    diff = F.col("value_b") - F.col("value_a")
    word = F.when(diff > 0, "higher").when(diff < 0, "lower").otherwise("equal")
    return F.concat(
        F.lit("- "), F.col("metric"), F.lit(": "), label_b, F.lit(" is "), word, F.lit(" than "), label_a,
        F.lit(" ("), fixed("value_a", 2), F.lit(" vs "), fixed("value_b", 2), F.lit(", difference "),
        fixed(diff, 2), F.lit(")"),
    )


def offline_reports(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Rule-based reports from compare_pairs' metrics, one per request."""
    m = metrics.join(display_labels(requests), "request_id")
    line = _line(F.col("label_1"), F.col("label_2"))
    section = F.when(F.col("metric").isin(*RIDER_METRICS), "rider").otherwise("machine")
    faster = F.when(F.col("metric") == "Speed_kmh", F.signum(F.col("value_b") - F.col("value_a")))
    per = m.groupBy("request_id", "label_1", "label_2").agg(
        F.array_sort(F.collect_list(F.struct("ord", section.alias("section"), line.alias("line")))).alias("lines"),
        F.max(faster).alias("faster"),
    )

    def body(name: str) -> Column:
        picked = F.filter("lines", lambda e: e["section"] == name)
        return F.array_join(F.transform(picked, lambda e: e["line"]), "\n")

    verdict = (
        F.when(F.col("faster") > 0, F.concat(F.col("label_2"), F.lit(" carried more mean speed than "), F.col("label_1"), F.lit(".")))
        .when(F.col("faster") < 0, F.concat(F.col("label_1"), F.lit(" carried more mean speed than "), F.col("label_2"), F.lit(".")))
        .otherwise(F.lit("Mean speed is level or unavailable."))
    )
    report = F.concat(
        F.lit("## Rider\n"), body("rider"), F.lit("\n\n## Machine setup\n"), body("machine"),
        F.lit("\n\n## Team summary\n"), verdict,
    )
    return per.select("request_id", report.alias("report"), F.lit("offline").alias("source"), F.lit("ok").alias("status"))
