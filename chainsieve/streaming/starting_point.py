"""Start a block stream from the chain head instead of the earliest block."""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chainsieve.jobs.stored_profiles import store_profiles
from chainsieve.operators.blocks import (
    extract_block_transactions,
    get_latest_block_number,
)
from chainsieve.sources import files


class StartingPoint(NamedTuple):
    """The latest ingested block number and the profile snapshot folder, if any, as of a stream's first start."""

    head: int | None
    profiles: str | None

    @classmethod
    def of(
        cls, output: str, blocks: DataFrame, with_profiles: bool = False
    ) -> "StartingPoint":
        """Compute and save the starting point from the ingested ``blocks`` on first start, and load it on restart."""
        spark = blocks.sparkSession
        path = f"{output}/starting_point.json"
        if not files.exists(spark, path):
            # The JSON file is written last as a commit marker. An interrupted first start is redone in a new folder.
            point = cls(
                get_latest_block_number(blocks),
                f"profiles-{uuid.uuid4().hex}" if with_profiles else None,
            )
            if with_profiles:
                store_profiles(
                    extract_block_transactions(blocks), f"{output}/{point.profiles}"
                )
            files.write_text(spark, path, json.dumps(point._asdict()))
        return cls(**json.loads(files.read_text(spark, path)))

    def later(self, blocks: DataFrame) -> DataFrame:
        """Return the blocks numbered above ``head``, regardless of arrival time."""
        return blocks if self.head is None else blocks.filter(col("number") > self.head)
