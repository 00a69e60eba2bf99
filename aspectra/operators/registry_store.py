"""A writable registry over a read-only base table.

New models are appended to an additions table and promotions to a promotion
log, both under one state folder.  Readers see the base rows plus the
additions, with production flags derived from the newest log entry.  Every
change is a folder that appears whole, under the model's version or the log
entry's number, so of several writers that want the same one a single one
gets it.  History is kept, and a failed write leaves the previous state intact.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, functions as F

from aspectra.operators import registry as reg
from aspectra.sources.publish import publish
from aspectra.sources.tables import read_or_empty


class RegistryStore:
    def __init__(self, base: DataFrame, state_dir: str):
        self.spark = base.sparkSession
        self.base = base.select(*[f.name for f in reg.REGISTRY_SCHEMA.fields])
        self.state_dir = state_dir
        self.additions_path = os.path.join(state_dir, "registry_additions")
        self.log_path = os.path.join(state_dir, "promotion_log")

    def additions(self) -> DataFrame:
        return read_or_empty(self.spark, self.additions_path, reg.REGISTRY_SCHEMA).select(reg.REGISTRY_SCHEMA.names)

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, reg.PROMOTION_LOG_SCHEMA).select(reg.PROMOTION_LOG_SCHEMA.names)

    def current(self) -> DataFrame:
        """Base rows plus additions, flags as the promotion log makes them."""
        rows = self.base.unionByName(self.additions())
        return reg.flags_after(rows, self.log())

    def register(self, new_row: DataFrame) -> DataFrame:
        """Append a new model; a version already present is refused, also if another writer adds it at the same time."""
        reg.register_model(self.current(), new_row)
        if not publish(new_row.select(reg.REGISTRY_SCHEMA.names), self.additions_path, f"model={new_row.first()['version']}"):
            raise reg.RegistryError("version already registered")
        return self.current()

    def require_new(self, version: str) -> None:
        """Refuse a version that is registered already."""
        if not self.current().where(F.col("version") == version).isEmpty():
            raise reg.RegistryError("version already registered")

    def promote(self, version: str, clock: dt.datetime) -> DataFrame:
        """Append one promotion-log row; unknown versions are refused.

        If another writer takes the next number first, this entry gets the one after it."""
        while True:
            entry = reg.promotion_entry(self.current(), self.log(), version, clock)
            if publish(entry, self.log_path, f"entry={entry.first()['seq']}"):
                return self.current()
