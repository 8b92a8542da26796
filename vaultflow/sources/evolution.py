"""Tables whose files differ in columns and types, because their source changed between ingests.

Spark takes the columns of a folder from one of its files, so columns that only other
files have would vanish without an error. Here, files are grouped by what they hold,
each group is read as it was written, and the groups are put together by column name: a
column that a file lacks is NULL in its rows, and a type that changed takes the wider one
(text, if some files hold text). Files of one write are alike, so one of them is looked at.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.sources.live_files import read_files

# Spark names the files of a write after their number and an id that they share.
PART_NUMBER = re.compile(r"/part-\d+-(?=[0-9a-f]{8}-)|[-.]c\d+(?=\.[^/]*$)")
LOOKUPS = 16


class FileGroup:
    """Files with the same columns and types, and how many writes they come from."""

    def __init__(self, schema: T.StructType, files: list[str], writes: int) -> None:
        self.schema, self.files, self.writes = schema, files, writes


def group_by_schema(spark: SparkSession, files: Sequence[str]) -> list[FileGroup]:
    """The files (URIs) by what they hold, in an order that doesn't depend on when they were written."""
    writes = defaultdict(list)
    for file in files:
        writes[PART_NUMBER.sub("/", file)].append(file)
    alike = list(writes.values())
    with ThreadPoolExecutor(LOOKUPS) as pool:
        schemas = list(pool.map(lambda own: read_files(spark, own[:1]).schema, alike))
    members, counts, found = defaultdict(list), Counter(), {}
    for schema, own in zip(schemas, alike):
        key = schema.json()
        found[key] = schema
        members[key] += own
        counts[key] += 1
    return [FileGroup(found[key], members[key], counts[key]) for key in sorted(found)]


def read_groups(spark: SparkSession, groups: Sequence[FileGroup], declared: T.StructType | None = None) -> DataFrame:
    """All rows of the groups in the columns of ``declared``, followed by new ones by name.

    Without ``declared``, the first group's columns come first. A declared column that no file
    has is NULL.
    """
    frames = [read_files(spark, group.files) for group in groups]
    if declared is not None:
        frames.insert(0, spark.createDataFrame([], declared))
    if len(frames) == 1:
        return frames[0]
    fields = [(f.name.lower(), f.dataType) for frame in frames for f in frame.schema]
    texts = {name for name, dtype in fields if dtype == T.StringType()}
    mixed = {name for name, dtype in fields if name in texts and dtype != T.StringType()}
    frames = [
        frame.withColumns({c: F.col(c).cast("string") for c in frame.columns if c.lower() in mixed}) for frame in frames
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    known = len(frames[0].columns)
    return merged.select(*merged.columns[:known], *sorted(merged.columns[known:]))


def read_merged(spark: SparkSession, files: Sequence[str], declared: T.StructType | None = None) -> DataFrame:
    """All rows of the files, whatever columns and types each of them has."""
    return read_groups(spark, group_by_schema(spark, files), declared)


def schema_changes(spark: SparkSession, groups: Sequence[FileGroup], declared: T.StructType) -> DataFrame:
    """How files differ from the declared columns, and in how many writes.

    One row per column and difference: column_name, change ('added', 'dropped' or 'retyped'),
    declared_type, found_type, writes.
    """
    expected = {f.name.lower(): f.dataType.simpleString() for f in declared}
    changes: Counter = Counter()
    for group in groups:
        found = {f.name.lower(): f.dataType.simpleString() for f in group.schema}
        for name in expected.keys() | found.keys():
            before, after = expected.get(name), found.get(name)
            if before != after:
                change = "added" if before is None else "dropped" if after is None else "retyped"
                changes[name, change, before or "", after or ""] += group.writes
    rows = [(name, change, before or None, after or None, n) for (name, change, before, after), n in sorted(changes.items())]
    return spark.createDataFrame(
        rows, "column_name string, change string, declared_type string, found_type string, writes long"
    )
