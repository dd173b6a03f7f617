"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from quadlake.llm.arrays import run_start_mask


@dataclass(frozen=True)
class SpillConfig:
    """Spill directory and memory limits for a task.

    Spill files are anonymous, so they are deleted even if the task fails, and retries start clean.

    Attributes:
        folder: a mounted directory for spill files.
        memory_bytes: the memory limit for a single array or queue.
        block: the number of elements processed at a time.
    """

    folder: str
    memory_bytes: int = 24 << 20
    block: int = 1 << 16

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> Iterator[slice]:
        """Split ``size`` elements into consecutive slices of at most ``block`` elements."""
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class ExternalPriorityQueue:
    """A disk-backed priority queue of tuples, with FIFO ordering for equal priorities.

    Tuples are pushed and popped in batches, as the columns of a matrix. When the memory budget is
    exceeded, the tuples that will be popped last are spilled to disk.
    """

    def __init__(self, space: SpillConfig):
        self._space = space
        self._priorities: list[int] = []
        self._on_disk: dict[int, deque[int]] = {}
        self._in_memory: dict[int, deque[np.ndarray]] = {}
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def append(self, priority: int, tuples: np.ndarray) -> None:
        """Enqueue tuples that share the same priority."""
        if priority not in self._in_memory:
            heapq.heappush(self._priorities, priority)
            self._on_disk[priority], self._in_memory[priority] = deque(), deque()
        self._in_memory[priority].append(tuples.copy())
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._space.memory_bytes:
            self._spill()

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples, each with its own priority."""
        order = np.argsort(priorities, kind="stable")
        priorities = priorities[order]
        tuples = tuples.take(order, axis=1)
        run_starts = np.flatnonzero(run_start_mask(priorities))
        run_bounds = pairwise([*run_starts.tolist(), len(order)])
        for priority, (start, end) in zip(priorities[run_starts].tolist(), run_bounds):
            self.append(priority, tuples[:, start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Return the minimum priority and dequeue its oldest tuples (all, or at least a block)."""
        priority = self._priorities[0]
        chunks = []
        count = 0
        on_disk = self._on_disk[priority]
        in_memory = self._in_memory[priority]
        while count < self._space.block and (on_disk or in_memory):
            if on_disk:
                self._file.seek(on_disk.popleft())
                chunks.append(np.load(self._file))
            else:
                chunks.append(in_memory.popleft())
                self._held_bytes -= chunks[-1].nbytes
            count += chunks[-1].shape[1]
        if not (on_disk or in_memory):
            heapq.heappop(self._priorities)
            del self._on_disk[priority], self._in_memory[priority]
        if self._file and not self:
            self._file.close()
            self._file = None
        return priority, np.concatenate(chunks, axis=1)

    def _spill(self) -> None:
        self._file = self._file or self._space.file()
        self._file.seek(0, os.SEEK_END)
        for priority in sorted(self._priorities, reverse=True):
            if self._held_bytes <= self._space.memory_bytes // 2:
                break
            if buffered := self._in_memory[priority]:
                tuples = np.concatenate(buffered, axis=1)
                buffered.clear()
                self._held_bytes -= tuples.nbytes
                for block in self._space.blocks(tuples.shape[1]):
                    self._on_disk[priority].append(self._file.tell())
                    np.save(self._file, np.ascontiguousarray(tuples[:, block]))
