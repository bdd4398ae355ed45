"""Test helpers: skewed ratings, a pure-Python reference bias model, and shuffle write metrics."""

import json
import random
import tempfile
from collections import defaultdict
from pathlib import Path

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
SECONDS_PER_YEAR = 31_557_600


def make_skewed_ratings():
    """Generate six years of ratings with hot user and item keys, duplicates, single-rating keys and null IDs."""
    rng = random.Random(5)

    def sample_id():
        return rng.choice(
            [
                7,
                7,
                7,
                None,
                2**40 + rng.randrange(900),
                *(rng.randrange(40) for _ in range(4)),
            ]
        )

    return [
        (
            sample_id(),
            sample_id(),
            rng.randint(1, 10) / 2,
            rng.randrange(6) * SECONDS_PER_YEAR + SECONDS_PER_YEAR // 2,
        )
        for _ in range(1_500)
    ]


def regularized_means(key_value_pairs, lam):
    groups = defaultdict(list)
    for key, value in key_value_pairs:
        groups[key].append(value)
    return {
        key: sum(values) / (len(values) + lam)
        for key, values in groups.items()
        if key is not None
    }


def fit_reference_biases(rows, lam):
    """Return the global mean, item biases and user biases."""
    mu = sum(row[2] for row in rows) / max(len(rows), 1)
    item_biases = regularized_means(
        ((item, rating - mu) for _, item, rating, _ in rows), lam
    )
    residuals = (
        (user, rating - mu - item_biases[item])
        for user, item, rating, _ in rows
        if item in item_biases
    )
    return mu, item_biases, regularized_means(residuals, lam)


def measure_shuffle_write(spark, action):
    """Run ``action`` and return the shuffle bytes and records written, measured from a dedicated event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(
            Path(log_dir).as_uri()
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "gauge", *listener_args, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "gauge").read_text().splitlines())
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    return [
        sum(task[f"Shuffle {unit} Written"] for task in shuffle_metrics)
        for unit in ("Bytes", "Records")
    ]
