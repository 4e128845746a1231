"""Interfaces for user-supplied models, and offline stub implementations.

A model is passed as a *loader*: a picklable, zero-argument function that returns the model.
Each task calls it once, so clients and weights are initialized on the executors.
"""

import functools
import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from twinrank.functions.vectors import DIMENSIONS

DONT_KNOW = "I don't know"


@dataclass(frozen=True)
class ChatRequest:
    """A single request to a language model.

    ``messages`` holds the system and user messages as ``role``/``content`` dicts. ``question`` and
    ``first_source`` duplicate parts of those messages for extractive models.
    """

    messages: list[dict[str, str]]
    temperature: float
    max_tokens: int
    question: str | None
    first_source: str | None


Embedder = Callable[[list[str]], Sequence[Sequence[float]]]
EmbedderLoader = Callable[[], Embedder]
Chat = Callable[[ChatRequest], str]


@dataclass(frozen=True)
class LanguageModel:
    """A chat model's loader and request settings.

    ``concurrency`` is the number of in-flight calls per task, and ``attempts`` is the number of
    tries before a call is recorded as failed. A task commits after about ``calls_per_commit`` calls
    per connection, which bounds the work repeated after an interruption. Unless answers are written
    to a mounted directory, each commit ends the task, and the next task reloads the model.
    """

    load: Callable[[], Chat]
    temperature: float = 0.3
    max_tokens: int = 1000
    concurrency: int = 1
    attempts: int = 1
    calls_per_commit: int = 16


def find_tokens(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, for models that receive raw text."""
    return re.findall(r"[^\W_]+", text.lower())


def hashing_embedder() -> Embedder:
    """Return a feature-hashing embedder (Weinberger et al., 2009).

    Each token is counted in the bucket given by the first byte of its MD5 hash.
    """

    @functools.lru_cache(1 << 18)
    def hash_token(token: str) -> int:
        return hashlib.md5(token.encode(), usedforsecurity=False).digest()[0]

    def embed(texts: list[str]) -> np.ndarray:
        vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
        for vector, text in zip(vectors, texts):
            buckets = np.fromiter(map(hash_token, find_tokens(text)), np.intp)
            vector[:] = np.bincount(buckets, minlength=DIMENSIONS)
        return vectors

    return embed


def citing_chat() -> Chat:
    """Return a stub model that cites the first source's title.

    It replies ``DONT_KNOW`` if there is no source and raises ``ValueError`` on an empty question.
    """

    def reply(request: ChatRequest) -> str:
        if not request.question:
            raise ValueError("The question is empty.")
        return (
            DONT_KNOW if request.first_source is None else f"[{request.first_source}]"
        )

    return reply


def quoting_chat() -> Chat:
    """Return a stub model that echoes the first source, or replies ``DONT_KNOW`` without one."""
    return lambda request: (
        DONT_KNOW if request.first_source is None else request.first_source
    )
