"""Licences that the licence scan knows without a list of one's own."""

from pathlib import Path

# Licence texts as published, by their common identifiers.
LICENCE_TEXTS = {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(__file__).with_name("licence_files").glob("*.txt"))}
