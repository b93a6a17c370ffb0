"""Clients for websites and hosted text models. Any callable with the same signature can be substituted."""

import os
import re
import time
from collections.abc import Callable
from typing import Any, NamedTuple

from newsrisk import __version__

MODEL_KEY_ENV_VAR = "NEWSRISK_MODEL_KEY"

_CHARSET_PATTERN = re.compile(r"""charset=["']?([\w-]+)""", re.ASCII | re.IGNORECASE)
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta\s[^<>]*?charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)


class Response(NamedTuple):
    """An HTTP response from a website."""

    status: int | None
    html: str | None
    redirect_to: str | None = None


class SamplingParams(NamedTuple):
    """Sampling parameters for text generation."""

    max_tokens: int = 150
    temperature: float = 0.7
    frequency_penalty: float = 0.3


class ModelRequest(NamedTuple):
    """A completion request. ``task`` lets a client route different tasks to different models."""

    task: str
    prompt: str
    sampling: SamplingParams


class Choice(NamedTuple):
    """A generated reply. A ``finish_reason`` of "length" means it was truncated at the token limit."""

    text: str | None
    finish_reason: str | None = "stop"


class Completion(NamedTuple):
    """A model response with its choices and token usage."""

    choices: list[Choice]
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


# Implementations of both must be thread-safe and raise an exception on failure.
Transport = Callable[[str], Response]
ModelClient = Callable[[ModelRequest], Completion]


def _get_http_session() -> Any:
    try:
        import requests
    except ImportError as exc:
        raise ImportError(
            "Live sites and hosted models need requests: install newsrisk[live]."
        ) from exc
    session = requests.Session()
    session.headers["User-Agent"] = f"newsrisk/{__version__}"
    return session


def _decode_html(content: bytes, content_type: str) -> str:
    """Decode HTML using the Content-Type charset or, if absent, the ``meta`` tag charset, falling back to UTF-8."""
    if charset_match := _CHARSET_PATTERN.search(content_type):
        charset = charset_match[1]
    else:
        charset = (
            charset_match[1].decode()
            if (charset_match := _META_CHARSET_PATTERN.search(content))
            else "utf-8"
        )
    try:
        return content.decode(charset, errors="replace")
    except LookupError:
        return content.decode(errors="replace")


class HttpTransport:
    """Sends GET requests over pooled connections and follows redirects."""

    def __init__(self, timeout_s: float = 30.0):
        self.session = _get_http_session()
        self._timeout_s = timeout_s

    def __call__(self, url: str) -> Response:
        deadline = time.monotonic() + self._timeout_s
        chunks = []
        with self.session.get(url, timeout=self._timeout_s, stream=True) as response:
            # The socket timeout only covers inactivity; a response that streams indefinitely needs an overall deadline.
            for chunk in response.iter_content(2**14):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"The page was not complete after {self._timeout_s} s."
                    )
                chunks.append(chunk)
        return Response(
            response.status_code,
            _decode_html(b"".join(chunks), response.headers.get("Content-Type", "")),
        )


class HttpModelClient:
    """Posts prompts to a JSON text-completion endpoint.

    The API key is read from the executor's environment, so it is never serialized into a plan, task or table. It is
    also redacted from error messages before they reach the call log.
    """

    def __init__(self, url: str, model: str, timeout_s: float = 60.0):
        self._key = os.environ.get(MODEL_KEY_ENV_VAR, "").strip()
        if not self._key:
            raise RuntimeError(
                f"Set {MODEL_KEY_ENV_VAR} in the environment of the executors."
            )
        self.session = _get_http_session()
        self.session.headers["Authorization"] = f"Bearer {self._key}"
        self._url = url
        self._model = model
        self._timeout_s = timeout_s

    def __call__(self, request: ModelRequest) -> Completion:
        payload = {
            "model": self._model,
            "prompt": request.prompt,
            **request.sampling._asdict(),
        }
        try:
            response = self.session.post(
                self._url, json=payload, timeout=self._timeout_s
            )
            response.raise_for_status()
            body = response.json()
        except OSError as exc:
            raise RuntimeError(
                f"{type(exc).__name__}: {exc}".replace(self._key, "***")
            ) from None
        usage = body.get("usage") or {}
        choices = [
            Choice(choice.get("text"), choice.get("finish_reason"))
            for choice in body.get("choices") or []
        ]
        return Completion(
            choices, usage.get("prompt_tokens"), usage.get("completion_tokens")
        )
