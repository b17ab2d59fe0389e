"""A crash-safe commit protocol for replacing files or partitions in an output directory.

Spark's built-in overwrite deletes a partition before its replacement is in place, and cannot clear one.
Each change is therefore committed in three steps:

1. Spark stages the new data in ``_changes/<id>/new``. A crash here leaves the output untouched.
2. A single rename installs the manifest as ``_pending.json``. This is the commit point.
3. The replaced entries move to ``_changes/<id>/old``, the staged ones move into place, and the manifest
   moves to ``_log``. If this is interrupted, the next writer completes it from the manifest. The single
   marker file in ``_log/count`` is named after the commit count, which avoids listing the log.

Data written by earlier runs is archived under ``old``, never deleted. Assumes a single writer per output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from shelfcast.sources.folder import Folder

_PENDING_FILE = "_pending.json"
_LOG_DIR = "_log"
_COUNT_FILE = "_log/count"
_VISIBLE_GLOB = "[^_.]*"


class Publisher:
    """Commits changes to a directory's entries: the files or subdirectories that match ``pattern``."""

    def __init__(self, folder: Folder, pattern: str | None = None) -> None:
        self.folder = folder
        self.pattern = pattern or _VISIBLE_GLOB
        self._own_entries: set[str] = set()
        self._changes_seen = 0

    def entries(self) -> list[str]:
        return self.folder.glob(self.pattern)

    def is_published(self) -> bool:
        """Return whether the output has ever been written, even with zero rows."""
        return (
            self.folder.exists(_LOG_DIR)
            or self.folder.exists(_PENDING_FILE)
            or bool(self.entries())
        )

    def change_count(self) -> int:
        manifest = self._pending()
        if manifest is not None and "number" in manifest:
            return manifest["number"]
        markers = self.folder.glob("*", _COUNT_FILE)
        return (
            int(markers[0])
            if markers
            else self.folder.count(f"{_LOG_DIR}/*.json") + (manifest is not None)
        )

    def has_change(self, name: str) -> bool:
        return (
            self.folder.exists(f"{_LOG_DIR}/{name}.json")
            or (self._pending() or {}).get("name") == name
        )

    def locate(self, pattern: str | None = None) -> dict[str, list[str]]:
        """Return the current entries grouped by base path, even while a commit is only partially applied."""
        pattern = pattern or self.pattern
        in_place_entries = self.folder.glob(pattern)
        manifest = self._pending()
        if manifest is None:
            return {self.folder.path: in_place_entries}
        stale_entries = self._not_moved_out(manifest)
        return {
            self.folder.path: [
                entry for entry in in_place_entries if entry not in stale_entries
            ],
            self.folder.path_of(manifest["new"]): self.folder.glob(
                pattern, manifest["new"]
            ),
        }

    def publish(
        self,
        write_fn: Callable[[str], None],
        *,
        replacing: Iterable[str] | None = None,
        name: str | None = None,
    ) -> None:
        """Call ``write_fn`` with a staging path, then commit the entries it wrote.

        They replace existing entries of the same name and those listed in ``replacing``; None replaces
        all entries. Pass a ``name`` to look up the commit later with :meth:`has_change`.
        """
        self.recover()
        base_version = self.change_count()
        commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        commit_dir = f"_changes/{commit_id}"
        manifest = {"name": name or commit_id, "number": base_version + 1}
        manifest |= {"new": f"{commit_dir}/new", "old": f"{commit_dir}/old"}
        write_fn(self.folder.path_of(manifest["new"]))
        if self.change_count() != base_version:
            raise RuntimeError(
                f"another job changed {self.folder.path} meanwhile; run this one again"
            )

        staged = set(self.folder.glob(self.pattern, manifest["new"]))
        replaced = set(
            self.entries()
            if replacing is None
            else filter(self.folder.exists, staged.union(replacing))
        )
        self.folder.write_text(
            f"{commit_dir}/note.json",
            json.dumps(manifest | {"replaced": sorted(replaced)}),
        )
        self.folder.move(f"{commit_dir}/note.json", _PENDING_FILE)
        self._swap(manifest, replaced, staged)

        own_entries = self._own_entries if self._changes_seen == base_version else set()
        self._discard_own(commit_dir, replaced, own_entries)
        self._own_entries, self._changes_seen = (
            own_entries - replaced
        ) | staged, base_version + 1

    def recover(self) -> None:
        """Complete the pending commit left by an interrupted run, if any."""
        manifest = self._pending()
        if manifest is not None:
            manifest["number"] = self.change_count()
            self._swap(
                manifest,
                self._not_moved_out(manifest),
                self.folder.glob(self.pattern, manifest["new"]),
            )

    def _pending(self) -> dict | None:
        return (
            json.loads(self.folder.read_text(_PENDING_FILE))
            if self.folder.exists(_PENDING_FILE)
            else None
        )

    def _not_moved_out(self, manifest: dict) -> set[str]:
        return set(manifest["replaced"]) - set(
            self.folder.glob(self.pattern, manifest["old"])
        )

    def _swap(
        self, manifest: dict, replaced: Iterable[str], staged: Iterable[str]
    ) -> None:
        for entry in sorted(replaced):
            self.folder.move(entry, f"{manifest['old']}/{entry}")
        for entry in sorted(staged):
            self.folder.move(f"{manifest['new']}/{entry}", entry)
        self._mark_count(str(manifest["number"]))
        self.folder.move(_PENDING_FILE, f"{_LOG_DIR}/{manifest['name']}.json")

    def _mark_count(self, count: str) -> None:
        markers = self.folder.glob("*", _COUNT_FILE)
        if not markers:
            self.folder.write_text(f"{_COUNT_FILE}/{count}", "")
        elif markers != [count]:
            self.folder.move(f"{_COUNT_FILE}/{markers[0]}", f"{_COUNT_FILE}/{count}")

    def _discard_own(
        self, commit_dir: str, replaced: set[str], own_entries: set[str]
    ) -> None:
        """Delete the replaced entries that this instance wrote, which a long-running stream would accumulate."""
        if replaced <= own_entries:
            self.folder.remove(commit_dir)
            return
        for entry in replaced & own_entries:
            self.folder.remove(f"{commit_dir}/old/{entry}")
