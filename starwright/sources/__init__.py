"""Table readers, writers and storage locations."""
