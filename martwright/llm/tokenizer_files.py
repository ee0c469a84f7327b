"""Read tokenizer files on the driver and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file as text. Relative paths resolve against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return file.read_text(encoding="utf-8")


def broadcast_tokenizer(spark: SparkSession, definition: str) -> Broadcast:
    """Broadcast the output of ``read_tokenizer`` in the format ``get_or_build_cached`` expects."""
    return spark.sparkContext.broadcast({"definition": definition})
