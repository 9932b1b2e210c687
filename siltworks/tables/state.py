"""Table state stored as versioned JSON files. Writing the next version is the single step that commits a change."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from siltworks.errors import ConcurrentWriteError
from siltworks.files import Folder

State = dict[str, Any]


def load_state(spark: SparkSession, table_folder: str) -> tuple[int, State]:
    """Return the latest version and its state, or version 0 and an empty state if nothing is stored yet."""
    folder = Folder(spark, f"{table_folder}/state")
    file_name = folder.last_name("[0-9]*.json")
    if file_name is None:
        return 0, {}
    return int(file_name.removesuffix(".json")), json.loads(folder.read_text(file_name))


def save_state(
    spark: SparkSession, table_folder: str, version: int, state: State
) -> None:
    folder = Folder(spark, f"{table_folder}/state")
    if not folder.publish_text(
        f"{version:08d}.json", json.dumps(state), draft_name=f"_{uuid.uuid4().hex}"
    ):
        raise ConcurrentWriteError(
            f"Another job has already written version {version} of {table_folder}."
        )
