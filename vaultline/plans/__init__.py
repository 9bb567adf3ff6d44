"""The event store and the indexing pipelines that write to it."""

from vaultline.plans.store import EventStore, shared_folder

__all__ = ["EventStore", "shared_folder"]
