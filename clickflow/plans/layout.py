"""Where each layer lives under a lakehouse root (any Hadoop-compatible URI)."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Paths of the landing folder and of every table under ``root``."""

    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._path("landing")

    @property
    def bronze(self) -> str:
        return self._path("bronze", "events")

    @property
    def stream_bronze(self) -> str:
        return self._path("bronze", "stream_events")

    @property
    def stream_checkpoint(self) -> str:
        """The checkpoint that belongs to the streaming bronze sink; never reuse one without the other."""
        return self._path("_checkpoints", "stream_bronze")

    @property
    def stream_batches(self) -> str:
        """Streaming bronze kept as one folder per micro-batch, which can be compacted."""
        return self._path("bronze", "stream_batches")

    @property
    def batches_checkpoint(self) -> str:
        """The checkpoint that belongs to :attr:`stream_batches`."""
        return self._path("_checkpoints", "stream_batches")

    @property
    def quarantine(self) -> str:
        return self._path("bronze", "quarantine")

    @property
    def held_lines(self) -> str:
        """Lines of landing files that were not admitted to bronze."""
        return self._path("bronze", "held_lines")

    @property
    def silver(self) -> str:
        return self._path("silver", "events")

    def gold(self, name: str) -> str:
        return self._path("gold", name)
