"""Peak analytics over epidemic feeds and public posts, as Spark batch and streaming jobs."""

from crestline.sinks.document_store import DocumentStore
from crestline.sources.location import Source

__all__ = ["DocumentStore", "Source"]
