"""Read-only arrays written to shared storage by one task and memory-mapped by others."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class ShardFiles:
    """A directory with one Arrow file per shard, at a full URI accessible to every executor."""

    uri: str

    def write(self, shard: int, arrays: Mapping[str, np.ndarray]) -> None:
        """Write a shard atomically, so failed or duplicate task attempts are safe."""
        filesystem, path = self._locate(shard)
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def open(self, shard: int) -> dict[str, np.ndarray]:
        """Load a shard's arrays, memory-mapping them if the file system is locally mounted."""
        filesystem, path = self._locate(shard)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        filesystem, directory = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.uri)
        )
        return filesystem, f"{directory}/shard-{shard:07d}.arrow"
