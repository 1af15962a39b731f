"""Resumable pipeline steps whose outputs persist across Spark applications, so completed work is never repeated.

Each output is published with a fingerprint of all its inputs, including the previous step's fingerprint.
A step is therefore rerun if it never completed, or if any of its own or an upstream step's inputs has changed.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom import __version__
from creditloom.sources.locations import Files
from creditloom.sources.published import PublishedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A transformation of the previous step's output, with the ``fingerprints`` of any inputs it introduces."""

    name: str
    apply: Callable[[DataFrame], DataFrame]
    fingerprints: Sequence[str] = ()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the names, sizes and modification times of all files under ``path``, without opening them."""
    listing = Files(path).state(spark, schema="")
    return listing.selectExpr("concat_ws(':', count(*), bit_xor(xxhash64(*)))").first()[
        0
    ]


def publish_steps(docs: DataFrame, steps: Iterable[Step], folder: str) -> DataFrame:
    """Refresh each step's ``PublishedTable`` in ``folder`` if it is stale, and return the last step's output.

    The first step's fingerprints must cover ``docs``.
    """
    fingerprint = __version__
    for step in steps:
        fingerprint = hashlib.sha256(
            repr((fingerprint, step.name, *step.fingerprints)).encode()
        ).hexdigest()
        table = PublishedTable(docs.sparkSession, f"{folder}/{step.name}")
        current_version = table.version()
        if current_version is not None and current_version.stamp == fingerprint:
            log.info("%s is up to date", step.name)
        else:
            table.replace(step.apply(docs), fingerprint)
            log.info("%s is published", step.name)
        docs = table.read()
    return docs
