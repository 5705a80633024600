"""Versioned Parquet tables with atomic overwrites and upserts.

Plain Parquet supports neither atomic overwrite nor merge. Each write therefore goes to a new
directory and becomes visible only once a numbered commit file lists the directories to read:

* A job that fails before committing leaves the table unchanged.
* If two jobs start from the same version, only one can commit the next version.
* Upserts are merge-on-read: new rows are written as a patch, and readers filter out the rows they
  replace. Replaced rows are looked up by key once and recorded by position in a deletion vector,
  so reads never shuffle the table by key. Patches are periodically merged with each other. Only
  ``replace`` and ``compact`` rewrite the base.

Commits require a rename that fails if the destination exists, as on HDFS. On object stores without
that guarantee, use a single writer per table.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.sql import string_literal
from lotbook.operators.checks import validate_schema
from lotbook.operators.groups import join_groups, semi_join, aggregate_by
from lotbook.session import one_file_per_task, shuffle_partitions
from lotbook.sources.files import Folder
from lotbook.sources.scratch import ZSTD_OPTIONS

# Maximum number of patches that a read has to open.
MAX_PATCHES = 24

# On-disk bytes that one task can sort in memory, where the rows are many times larger.
RANGE_BYTES = 8 * 1024 * 1024

_DATA_DIR = "data"

# A row's position is a 64-row block within a file, plus the row's bit in that block's bitmap.
_ROW_BLOCK_EXPRS = {
    "_stretch": "_metadata.row_index DIV 64",
    "_in_file": (
        f"xxhash64(substring_index(_metadata.file_path, '/{_DATA_DIR}-', -1), "
        "_metadata.row_index DIV 64)"
    ),
}
_ROW_POSITION_EXPRS = {
    **_ROW_BLOCK_EXPRS,
    "_bit": "shiftleft(1L, int(_metadata.row_index % 64))",
}
_DELETION_VECTOR_SCHEMA = "_stretch BIGINT, _in_file BIGINT, _bits BIGINT, _since INT"

# Metadata committed with the data, or a function that computes it from the written rows.
CommitMetadata = (
    Mapping[str, object] | Callable[[DataFrame], Mapping[str, object]] | None
)


class ConcurrentCommit(RuntimeError):
    """Another job committed to the table first. Reload the table and retry."""


class VersionPurged(LookupError):
    """The requested version contained rows that have since been erased or purged."""


@dataclass(frozen=True)
class Patch:
    """The directories holding the rows of one or more upserts and the keys they replace.

    ``outdates`` points to the deletion vector for older rows with those keys. If it is missing,
    readers compute it at read time.
    """

    version: int
    rows: str
    replaces: str
    upserts: int = 1
    outdates: str | None = None


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version."""

    version: int
    columns: Mapping[str, str]
    base: str
    # The oldest version that changes can be computed from, and the oldest readable version.
    base_version: int
    readable_from: int = 0
    keys: Sequence[str] = ()
    patches: Sequence[Patch] = ()
    notes: Mapping[str, object] = field(default_factory=dict)
    clustered_by: Sequence[str] = ()
    description: str = ""
    meanings: Mapping[str, str] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        """All directories referenced by this version."""
        patch_dirs = (
            name for patch in self.patches for name in (patch.rows, patch.replaces)
        )
        return {
            self.base,
            *patch_dirs,
            *(patch.outdates for patch in self.patches if patch.outdates),
        }


def _range_partition_count(df: DataFrame) -> int:
    """Return the input file count, capped at the shuffle partition count unless size needs more."""
    spark, files = df.sparkSession, df.inputFiles()
    default_partitions = shuffle_partitions(spark)
    if len(files) <= default_partitions:
        return len(files)
    folders = {unquote(file).rpartition("/")[0] for file in files}
    total_bytes = sum(Folder(spark, folder).size_of(".") for folder in folders)
    return min(
        len(files), max(default_partitions, math.ceil(total_bytes / RANGE_BYTES))
    )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, clustering, sort order, description and column comments."""

    partition_by: Sequence[str] = ()  # a full write creates one directory per value
    clustered_by: Sequence[str] = ()  # files are range-partitioned by these columns
    sorted_by: Sequence[str] = ()  # secondary sort order within files
    description: str = ""
    meanings: Mapping[str, str] = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        """The full sort key: clustering columns followed by secondary sort columns."""
        return list(dict.fromkeys([*self.clustered_by, *self.sorted_by]))

    def arrange(self, df: DataFrame, like_source: bool = False) -> DataFrame:
        """Range-partition and sort ``df`` for writing.

        Spark sizes range partitions by compressed bytes, which overloads tasks when the data
        compresses well. ``like_source`` uses one partition per input file instead.
        """
        if self.clustered_by:
            num_partitions = _range_partition_count(df) if like_source else 0
            df = df.repartitionByRange(
                *([num_partitions] if num_partitions else []), *self.order
            )
        return df.sortWithinPartitions(*self.order) if self.order else df


@dataclass(frozen=True)
class PendingWrite:
    """Staged rows that can be validated but are not visible to readers until committed."""

    rows: DataFrame
    commit: Callable[[], None]


def _commit_name(version: int) -> str:
    return f"_commit-{version:010d}.json"


class Table:
    """A table handle, pinned to the version it opened or last committed until ``reload``.

    If a ``declared`` schema is given, writes that do not match it are rejected. The
    ``before_commit`` hook may raise to abort a commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: Mapping[str, str] | None = None,
        layout: Layout = Layout(),
        before_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.declared = declared
        self.layout = layout
        self._before_commit = before_commit
        self._folder = Folder(spark, path)
        self._head: Commit | None = None
        self.reload()

    def reload(self) -> None:
        """Refresh this handle to the latest version."""
        self._head = self._newest()

    def is_current(self) -> bool:
        """Return whether this handle's version is still the latest."""
        return not self._folder.is_file(_commit_name(self.version + 1))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._head is not None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head.version if self._head else 0

    @property
    def head(self) -> Commit:
        """The commit for this handle's version."""
        if self._head is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._head

    @property
    def notes(self) -> Mapping[str, object]:
        """The metadata that writers committed with their data."""
        return self._head.notes if self._head else {}

    def stored_bytes(self) -> int:
        """Return the total size of the current version's files."""
        return sum(self._folder.size_of(name) for name in self.head.folders)

    def read(self, version: int | None = None) -> DataFrame:
        """Read this handle's version, or an earlier ``version`` that has not been invalidated.

        Falls back to the latest version if the handle's own version has been invalidated.
        """
        commit = self._readable(version)
        if not commit.patches:
            return self._scan(commit, commit.base)
        return self._compare(commit, commit.version).drop("added", "removed")

    def read_with_replaced(self) -> DataFrame:
        """Read without the deletion vector join, so the result may include replaced rows."""
        return self._written_rows(self._readable()).drop(
            "_written", *_ROW_POSITION_EXPRS
        )

    def compared_with(self, version: int) -> DataFrame | None:
        """Return the rows of both an earlier ``version`` and the current one in a single scan.

        Rows only in the current version are flagged ``added``, and rows only in the earlier one
        ``removed``. Returns None if a rewrite has since discarded the change history.
        """
        commit = self._readable()
        return None if version < commit.base_version else self._compare(commit, version)

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the added and removed rows from ``compared_with``, without the flag columns."""
        diff_df = self.compared_with(version)
        return (
            None
            if diff_df is None
            else diff_df.filter("added OR removed").drop("added", "removed")
        )

    def draft(
        self, df: DataFrame, notes: CommitMetadata = None, withdraw: bool = False
    ) -> PendingWrite:
        """Stage a full overwrite for the caller to validate and commit.

        With ``withdraw``, the commit invalidates all earlier versions, making them unreadable.
        """
        apply_layout = partial(self.layout.arrange, like_source=True)
        return self._draft_base(df, apply_layout, notes, withdraw)

    def draft_upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        notes: CommitMetadata = None,
    ) -> PendingWrite:
        """Stage an upsert in which ``df`` replaces existing rows with the same ``keys``.

        If given, ``scope`` must include every key in ``df``. All existing rows with a key in
        ``scope`` are removed, so those without a replacement are deleted.
        """
        if not self.exists:
            return self.draft(df, notes)
        head = self.head
        validate_schema(self.path, dict(df.dtypes), head.columns)
        if head.patches and list(head.keys) != list(keys):
            raise ValueError(
                f"{self.path} has upserts by {list(head.keys)}; compact it first"
            )
        if len(head.patches) >= MAX_PATCHES:
            head = self._with_folded_patches(head)
        version = head.version + 1
        version_expr = f"{version} AS _written"
        data_dir = self._write(self.layout.arrange(df.selectExpr("*", version_expr)))
        keys_dir = (
            data_dir
            if scope is None
            else self._write(scope.selectExpr(*keys, version_expr))
        )
        head = replace(head, version=version, keys=list(keys))
        commit = self._with_patch(head, Patch(version, data_dir, keys_dir))
        return self._draft_of(commit, data_dir, notes)

    def replace(
        self, df: DataFrame, notes: CommitMetadata = None, withdraw: bool = False
    ) -> DataFrame:
        """Stage and commit an overwrite (see ``draft``), then read back the written rows."""
        pending = self.draft(df, notes, withdraw)
        pending.commit()
        return pending.rows

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        notes: CommitMetadata = None,
    ) -> DataFrame:
        """Stage and commit an upsert (see ``draft_upsert``), then read back the written rows."""
        pending = self.draft_upsert(df, keys, scope, notes)
        pending.commit()
        return pending.rows

    def retain(self, retained_df: DataFrame, notes: CommitMetadata = None) -> DataFrame:
        """Overwrite the table with a subset of its rows and invalidate all earlier versions.

        ``retained_df`` must derive from ``read`` without a shuffle. Filtering preserves each file's
        range and sort order, so the layout is reapplied only if there are patches to merge.
        """
        head, layout = self.head, self.layout
        if (
            head.patches
            or not layout.order
            or list(head.clustered_by) != list(layout.clustered_by)
        ):
            return self.replace(retained_df, notes, withdraw=True)
        with one_file_per_task(self.spark):
            pending = self._draft_base(retained_df, lambda df: df, notes, withdraw=True)
        pending.commit()
        return pending.rows

    def compact(
        self,
        apply_layout: Callable[[DataFrame], DataFrame] | None = None,
        **options: str,
    ) -> None:
        """Compact the table into one directory, using ``apply_layout`` or the table's own layout.

        ``options`` are passed to the Parquet writer.
        """
        head, layout = self.head, self.layout
        last_change = head.patches[-1].version if head.patches else head.base_version
        base = self._write(
            (apply_layout or layout.arrange)(self.read()),
            layout.partition_by,
            **options,
        )
        self._commit(
            replace(
                head,
                version=head.version + 1,
                base=base,
                base_version=last_change,
                patches=(),
            )
        )

    def superseded(self) -> list[str]:
        """Return the URIs of data directories not referenced by the current version.

        This includes uncommitted writes, so call it only while no job is writing to the table.
        """
        return [self._folder.uri_of(name) for name in self._unread_folders()]

    def purge(self) -> None:
        """Delete unreferenced directories written by this handle, never those of other runs."""
        for name in self._unread_folders():
            self._folder.remove_own(name)

    def _unread_folders(self) -> list[str]:
        latest_commit = self._newest()
        in_use = latest_commit.folders if latest_commit else set()
        return [
            name for name in self._folder.names(f"{_DATA_DIR}-*") if name not in in_use
        ]

    def _load(self, version: int) -> Commit:
        payload = json.loads(self._folder.read_text(_commit_name(version)))
        return Commit(
            **{**payload, "patches": [Patch(**patch) for patch in payload["patches"]]}
        )

    def _newest(self) -> Commit | None:
        """Probe for the latest commit. Versions are contiguous, so no listing is needed."""
        latest_version, step = self.version, 1
        while step:
            if self._folder.is_file(_commit_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return (
            self._head if latest_version == self.version else self._load(latest_version)
        )

    def _readable(self, version: int | None = None) -> Commit:
        head, latest_commit = self.head, self._newest()
        if (version or head.version) >= latest_commit.readable_from:
            return head if version in (None, head.version) else self._load(version)
        if version:
            raise VersionPurged(
                f"version {version} of {self.path} can no longer be read"
            )
        return latest_commit

    def _draft_base(
        self,
        df: DataFrame,
        apply_layout: Callable,
        notes: CommitMetadata,
        withdraw: bool,
    ) -> PendingWrite:
        columns = dict(df.dtypes)
        validate_schema(self.path, columns, self.declared or columns)
        version, layout = self.version + 1, self.layout
        commit = Commit(
            version,
            columns,
            base=self._write(apply_layout(df), layout.partition_by),
            base_version=version,
            readable_from=(
                self._head.readable_from if self._head and not withdraw else version
            ),
            clustered_by=layout.clustered_by,
            description=layout.description,
            meanings=layout.meanings,
        )
        return self._draft_of(commit, commit.base, notes)

    def _draft_of(
        self, commit: Commit, data_dir: str, notes: CommitMetadata
    ) -> PendingWrite:
        staged_df = self._scan(commit, data_dir)
        metadata = {
            **self.notes,
            **(notes(staged_df) if callable(notes) else notes or {}),
        }
        return PendingWrite(
            staged_df, lambda: self._commit(replace(commit, notes=metadata))
        )

    def _commit(self, commit: Commit) -> None:
        self._before_commit()
        if not self._folder.create_text(
            _commit_name(commit.version), json.dumps(asdict(commit))
        ):
            raise ConcurrentCommit(
                f"version {commit.version} of {self.path} already exists"
            )
        self._head = commit

    def _write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> str:
        name = self._folder.new_name(_DATA_DIR)
        writer = df.write.options(**ZSTD_OPTIONS | options)
        writer.parquet(
            self._folder.uri_of(name), partitionBy=list(partition_by) or None
        )
        return name

    def _scan(
        self, commit: Commit, *data_dirs: str, stamped: bool = False
    ) -> DataFrame:
        columns = {**commit.columns, **({"_written": "int"} if stamped else {})}
        comments = {
            name: f"COMMENT {string_literal(text)}"
            for name, text in commit.meanings.items()
        }
        schema = (
            f"{name} {dtype} {comments.get(name, '')}"
            for name, dtype in columns.items()
        )
        df = self.spark.read.schema(", ".join(schema)).parquet(
            *map(self._folder.uri_of, data_dirs)
        )
        return df.selectExpr(*columns)

    def _written_rows(self, commit: Commit) -> DataFrame:
        """Return all base and patch rows with their position and upsert version (0 for base)."""
        position_cols = {
            name: F.expr(value) for name, value in _ROW_POSITION_EXPRS.items()
        }
        df = self._scan(commit, commit.base).withColumns(
            {"_written": F.lit(0), **position_cols}
        )
        if patch_dirs := [patch.rows for patch in commit.patches]:
            df = df.unionByName(
                self._scan(commit, *patch_dirs, stamped=True).withColumns(position_cols)
            )
        return df

    def _outdated_by(self, commit: Commit, patch: Patch) -> DataFrame:
        """Build the deletion vector for rows written before ``patch`` that match its keys."""
        older_patches = [
            other for other in commit.patches if other.version < patch.version
        ]
        existing_df = self._written_rows(replace(commit, patches=older_patches))
        keys_df = self._scan(commit, patch.replaces)
        # Join on a 128-bit hash of the keys, which shuffles far less data than several ID columns.
        hash_args = ", ".join(f"{key} IS NULL, {key}" for key in commit.keys)
        hash_cols = {
            f"_key_{seed}": F.expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)
        }
        matched_df = semi_join(
            existing_df.withColumns(hash_cols),
            keys_df.withColumns(hash_cols),
            list(hash_cols),
        )
        deletion_vector = aggregate_by(
            matched_df, list(_ROW_BLOCK_EXPRS), _bits="bit_or(_bit)"
        )
        return deletion_vector.withColumn("_since", F.lit(patch.version))

    def _with_patch(self, commit: Commit, patch: Patch) -> Commit:
        patch_with_vector = replace(
            patch, outdates=self._write(self._outdated_by(commit, patch))
        )
        return replace(commit, patches=[*commit.patches, patch_with_vector])

    def _with_folded_patches(self, commit: Commit) -> Commit:
        """Merge the most recent patches into one, dropping their superseded rows.

        An older patch is included only once the newer ones cover at least as many upserts as it
        does, so each row is rewritten a logarithmic number of times.
        """
        older_patches = list(commit.patches[:-2])
        to_merge = list(commit.patches[-2:])
        while older_patches and older_patches[-1].upserts <= sum(
            patch.upserts for patch in to_merge
        ):
            to_merge.insert(0, older_patches.pop())
        keys_df = self._scan(
            commit, *(patch.replaces for patch in to_merge), stamped=True
        )
        latest_versions_df = aggregate_by(
            keys_df, commit.keys, _written="max(_written)"
        )
        patches_df = self._scan(
            commit, *(patch.rows for patch in to_merge), stamped=True
        )
        current_df = join_groups(
            patches_df, latest_versions_df, [*commit.keys, "_written"], "left_semi"
        )
        patch = Patch(
            to_merge[-1].version,
            self._write(self.layout.arrange(current_df)),
            self._write(latest_versions_df),
            sum(patch.upserts for patch in to_merge),
        )
        return self._with_patch(
            replace(commit, patches=older_patches, base_version=patch.version), patch
        )

    def _compare(self, commit: Commit, earlier: int) -> DataFrame:
        df = self._written_rows(commit)
        if not commit.patches:
            return df.selectExpr(*commit.columns, "false AS added", "false AS removed")
        vector_paths = [
            self._folder.uri_of(patch.outdates)
            for patch in commit.patches
            if patch.outdates
        ]
        patches_without_vector = (
            patch for patch in commit.patches if not patch.outdates
        )
        deletion_vectors = [
            self._outdated_by(commit, patch) for patch in patches_without_vector
        ]
        if vector_paths:
            deletion_vectors.append(
                self.spark.read.schema(_DELETION_VECTOR_SCHEMA).parquet(*vector_paths)
            )
        deletions_df = aggregate_by(
            reduce(DataFrame.unionByName, deletion_vectors),
            list(_ROW_BLOCK_EXPRS),
            _now="bit_or(_bits)",
            _then=f"bit_or(IF(_since <= {earlier}, _bits, 0L))",
        )
        return (
            df.join(deletions_df, list(_ROW_BLOCK_EXPRS), "left")
            .filter("((_bit & _then) <> 0) IS NOT TRUE")
            .selectExpr(
                *commit.columns,
                f"_written > {earlier} AS added",
                "((_bit & _now) <> 0) IS TRUE AS removed",
            )
            .filter("NOT (added AND removed)")
        )
