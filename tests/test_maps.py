"""Maps of comparisons and further channels of exports, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.channels import SIGNALS
from pitwall.operators.coaching import model_reports
from pitwall.operators.extras import extra_channels
from pitwall.session import materialize


def processed(spark):
    """Two processed laps of request 1 moving north, one leaned row each, and request 2 without GPS."""
    rows = [(r, side, lap, pos, 100.0 * pos, 35.0 + pos / 1000, 139.0 + lap, 30.0 * (pos == 2), 34 * (pos == 3), r == 1)
            for r in (1, 2) for lap, side in ((1, "A"), (2, "B")) for pos in range(5)]
    df = spark.createDataFrame(rows, "request_id long, side string, lap int, pos long, Distance double, Latitude double, "
                                     "Longitude double, Lean_Angle double, TC_Intervention int, gps boolean")
    missing = [c for c in SIGNALS if c not in df.columns]
    return df.withColumn("Time", F.col("pos") / 10).withColumns({c: F.lit(None).cast("double") for c in missing})


def test_extra_channels_are_averaged_per_bucket(spark):
    data = ["5.00,1,80,x,1,9", "5.05,1,90,,2,9", "5.10,1,70,7,3,9", "bad,1,70,7,3,9", "9.00,,60", "", "9.35,,1e1,5"]
    text = ["preamble"] * 6 + ["Time,Lap,TWATER,VBAT,,TWATER", *data]
    rows = [("a.csv", i, line) for i, line in enumerate(text, 1)]
    rows += [("b.csv", i, "Time,Lap" if i == 7 else "1,1") for i in range(1, 10)] + [("c.csv", 1, "short")]
    got = extra_channels(spark.createDataFrame(rows, "source_file string, line_no long, line string")).collect()
    assert sorted((r["Lap"], r["bucket"], r["channel"], r["Time"], r["value"]) for r in got) == [
        (0, 0, "TWATER", 9.0, 60.0), (0, 3, "TWATER", 9.3, 10.0), (0, 3, "VBAT", 9.3, 5.0),
        (1, 0, "TWATER", 5.0, 85.0), (1, 1, "TWATER", 5.1, 70.0), (1, 1, "VBAT", 5.1, 7.0),
    ]


def refuse_some(prompts: list[str]) -> list[str]:
    """A made-up model that fails whenever it is sent the prompt "bad"."""
    if "bad" in prompts:
        raise ValueError
    return [p.upper() for p in prompts]


def test_one_failed_prompt_leaves_the_other_reports(spark):
    prompts = spark.createDataFrame([(1, "a"), (2, "bad"), (3, "c")], "request_id long, prompt string").coalesce(1)
    got = {r["request_id"]: (r["report"], r["status"]) for r in model_reports(prompts, f"{__name__}:refuse_some").collect()}
    assert got == {1: ("A", "ok"), 2: (None, "error: ValueError"), 3: ("C", "ok")}
