"""Sources: landed tables read with declared schemas, and parallel fetchers."""

from licita.sources.landed import (
    read_municipalities,
    read_notice_pages,
    read_refined,
    read_requests,
    read_saved_finds,
    read_store,
    read_table,
    read_university_pages,
    table_path,
)

__all__ = [
    "read_municipalities",
    "read_notice_pages",
    "read_refined",
    "read_requests",
    "read_saved_finds",
    "read_store",
    "read_table",
    "read_university_pages",
    "table_path",
]
