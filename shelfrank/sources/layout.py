"""Storage layout of a shop's persisted tables."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Layout:
    """The folders that a shop's jobs read and write. They may be on different file systems."""

    crawl: str
    landing: str
    store: str
    index: str
    vectors: str
    results: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        """Build a layout with one subfolder of ``root`` per field, named after that field."""
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})
