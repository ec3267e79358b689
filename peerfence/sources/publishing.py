"""Publish results to fixed paths in an output directory, overwriting the previous run.

Each run writes to a hidden draft directory. Once the draft is complete, its part files replace the
existing ones, and the `_SUCCESS` marker is absent only during that step. Published paths are never
deleted: if a result has fewer part files than before, the extra ones are replaced with empty files.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from peerfence.staging import resolve_hadoop_path, new_scratch_path

_COMPLETE, _INCOMPLETE = "_SUCCESS", "_INCOMPLETE"
_EXTENSIONS = {"text": "txt", "parquet": "parquet"}
_MAX_CONCURRENT_RENAMES = 16


class Draft:
    """The staged results of a run that has not been published yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._results: dict[str, tuple[DataFrame, str]] = {}

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write the result `name` as 'parquet' or 'text', and read it back for use in this run."""
        path = f"{self._folder}/{name}"
        df.write.save(path, file_format)
        self._results[name] = df, file_format
        return self._spark.read.load(path, file_format, df.schema)

    def _parts(self, folder: str) -> list[Any]:
        fs, path = resolve_hadoop_path(self._spark, folder)
        paths = (status.getPath() for status in fs.listStatus(path))
        return sorted(
            (path for path in paths if path.getName().startswith("part-")), key=str
        )

    def _put_in_place(self, name: str, target: str) -> None:
        df, file_format = self._results[name]
        fs, target_path = resolve_hadoop_path(self._spark, target)
        fs.mkdirs(target_path)
        part_files = self._parts(f"{self._folder}/{name}")
        existing_names = dict.fromkeys(
            part_file.getName() for part_file in self._parts(target)
        )
        candidate_names = (
            f"part-{index:05d}.{_EXTENSIONS[file_format]}" for index in count()
        )
        dest_names = chain(
            existing_names, (n for n in candidate_names if n not in existing_names)
        )

        hadoop = self._spark._jvm.org.apache.hadoop.fs
        conf = fs.getConf()
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), conf)

        def move_part_file(part_file: Any, dest_name: str) -> None:
            # Overwrite only when needed, as it costs several extra file system calls.
            if dest_name in existing_names:
                file_context.rename(
                    part_file, target_path.suffix(f"/{dest_name}"), rename_options
                )
            elif not fs.rename(part_file, target_path.suffix(f"/{dest_name}")):
                raise OSError(f"cannot write {target}/{dest_name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_part_file, part_files, dest_names))
        if stale_names := list(existing_names)[len(part_files) :]:
            df.limit(0).write.save(f"{self._folder}/empty-{name}", file_format)
            [empty_file] = self._parts(f"{self._folder}/empty-{name}")
            for dest_name in stale_names:
                dest_path = target_path.suffix(f"/{dest_name}")
                hadoop.FileUtil.copy(fs, empty_file, fs, dest_path, False, True, conf)

    def publish(self, output: str) -> None:
        """Move each result to `<output>/<name>`, then mark the output as complete."""
        fs, success_marker = resolve_hadoop_path(self._spark, f"{output}/{_COMPLETE}")
        _, incomplete_marker = resolve_hadoop_path(
            self._spark, f"{output}/{_INCOMPLETE}"
        )
        if fs.exists(success_marker) and not fs.rename(
            success_marker, incomplete_marker
        ):
            raise OSError(f"cannot mark {output} as incomplete")
        fs.createNewFile(incomplete_marker)
        for name in self._results:
            self._put_in_place(name, f"{output}/{name}")
        if not fs.rename(incomplete_marker, success_marker):
            raise OSError(f"cannot mark {output} as complete")


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[Draft]:
    """Yield a draft and publish it to `output` if the block exits without an error."""
    folder = new_scratch_path(spark, "draft")
    # Files can be renamed only within one file system.
    if (
        resolve_hadoop_path(spark, folder)[0].getUri()
        != resolve_hadoop_path(spark, output)[0].getUri()
    ):
        folder = f"{output}/_draft-{uuid.uuid4().hex}"
    try:
        draft = Draft(spark, folder)
        yield draft
        draft.publish(output)
    finally:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def get_published_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of the result `name`, raising if `output` has no `_SUCCESS` marker."""
    fs, success_marker = resolve_hadoop_path(spark, f"{output}/{_COMPLETE}")
    if not fs.exists(success_marker):
        raise FileNotFoundError(f"no complete run in {output}")
    return f"{output}/{name}"
