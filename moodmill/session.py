"""SparkSession helpers. Library functions always use the session of their input DataFrames."""

from __future__ import annotations

import sys
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs more than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Text processing is CPU-intensive, so even a few megabytes benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # One batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = threading.Lock()
_default_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``spark-submit`` picks the master if none is given."""
    builder = SparkSession.builder.appName("moodmill")
    if master:
        builder = builder.master(master)
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns several processes for every local file it writes.
        builder = builder.config(
            "spark.driver.defaultJavaOptions",
            "-Djdk.lang.Process.launchMechanism=VFORK",
        )
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that the user has not set explicitly.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _lock:
        ref_counts = _default_setting_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(managed_keys)
        for key in managed_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)
