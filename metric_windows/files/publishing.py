"""Keep output directories consistent for any reader by replacing them in full or binding them to one stream."""

import uuid

from pyspark.sql import DataFrameWriter

from metric_windows.files.paths import SharedPath

_PUBLISHED = "_published"
_STREAM_ID = "_stream_id"


def replace_folder(writer: DataFrameWriter, output_dir: SharedPath) -> None:
    """Replace the contents of ``output_dir`` with the writer's output.

    Files are staged in a sibling directory and swapped in once complete, so a failed write leaves the previous
    output intact. Replaced output is archived in ``_<name>.replaced``, which Spark ignores. Raises
    ``FileExistsError`` if the directory is non-empty and is not a previously published output.
    """
    if output_dir.children() and not (output_dir / _PUBLISHED).exists():
        raise FileExistsError(
            f"{output_dir} holds files that weren't published by this library"
        )
    run_id = uuid.uuid4().hex
    staging_dir = output_dir.parent / f"_{output_dir.name}.staged-{run_id}"
    writer.save(str(staging_dir))
    (staging_dir / _PUBLISHED).create()
    if output_dir.exists():
        output_dir.move_to(
            (output_dir.parent / f"_{output_dir.name}.replaced").make_folder() / run_id
        )
    staging_dir.move_to(output_dir)


def bind_output_to_checkpoint(
    output_dir: SharedPath, checkpoint: SharedPath | str
) -> None:
    """Bind a stream's output to its checkpoint on first start, and reject any other pairing afterwards.

    Sinks skip batch ids that they have already committed. A new checkpoint restarts at batch 0, so its first
    micro-batches would be silently dropped.
    """
    checkpoint = SharedPath(output_dir.spark, checkpoint)
    checkpoint_marker = checkpoint / _STREAM_ID
    output_marker = output_dir / _STREAM_ID
    if not checkpoint_marker.exists():
        checkpoint_marker.create(uuid.uuid4().hex)
    if output_marker.exists():
        if output_marker.read_text() != checkpoint_marker.read_text():
            raise ValueError(
                f"{output_dir} belongs to another checkpoint; a new checkpoint needs a new output"
            )
        return
    output_has_commits = any(
        (output_dir / log).children() for log in ("_spark_metadata", "_committed")
    )
    if output_has_commits != bool((checkpoint / "commits").children()):
        raise ValueError(
            f"{output_dir} and {checkpoint} weren't started together; renew both or neither"
        )
    output_marker.create(checkpoint_marker.read_text())
