"""Fake HTTP and model clients. They run in Spark's Python workers, so they record their calls in a file."""

import json
import os
import sys
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from newsrisk.functions.prompts import TEMPLATES
from newsrisk.sources.clients import Choice, Completion, ModelRequest, Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class EventRecorder:
    path: Path

    def add(self, *values) -> None:
        with self.path.open("a") as file:
            file.write(json.dumps(values) + "\n")

    def of(self, event_type: str) -> list[tuple]:
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        return sorted(
            tuple(values)
            for recorded_type, *values in map(json.loads, lines)
            if recorded_type == event_type
        )

    def pause(self) -> None:
        self.add("pause")


@dataclass(frozen=True)
class FakeSites:
    """Replays scripted ``(status, html)`` responses per URL. None raises a timeout, and the last entry repeats."""

    notes: EventRecorder
    scripts: dict[str, list]
    kills_first_worker: str | None = None

    def __call__(self):
        request_counts = Counter()

        def get(url: str) -> Response:
            self.notes.add("get", url)
            if (
                url == self.kills_first_worker
                and TaskContext.get().attemptNumber() == 0
            ):
                os._exit(1)
            request_counts[url] += 1
            if (
                scripted_response := self.scripts[url][: request_counts[url]][-1]
            ) is None:
                raise TimeoutError("no answer")
            return Response(*scripted_response)

        return get


@dataclass(frozen=True)
class EchoModel:
    """Returns a well-formed completion for every task, but always raises if the input contains "refused"."""

    notes: EventRecorder

    def __call__(self):
        return self.complete

    def complete(self, request: ModelRequest) -> Completion:
        prefix, suffix = TEMPLATES[request.task.partition(":")[0]].split("{input}")
        text = request.prompt.removeprefix(prefix).removesuffix(suffix)
        self.notes.add("ask", request.task, text)
        self.notes.add("sampling", *request.sampling)
        assert request.prompt == prefix + text + suffix
        if "refused" in text:
            raise RuntimeError("refused")
        replies = {
            "location": "Germany",
            "category": "Trade",
            "impact": "supply_chain_impact: Logistics",
        }
        reply = replies.get(request.task, f"In short: {text}")
        return Completion(
            [Choice(f"\n{reply}"), Choice("second")],
            prompt_tokens=7,
            completion_tokens=2,
        )


@dataclass(frozen=True)
class LengthLimitedModel(EchoModel):
    """Also rejects inputs longer than ``max_words``. Its summary is the first three words other than "hush"."""

    max_words: int

    def complete(self, request: ModelRequest) -> Completion:
        completion = super().complete(request)
        prefix, suffix = TEMPLATES[request.task].split("{input}")
        if (
            len(
                words := request.prompt.removeprefix(prefix)
                .removesuffix(suffix)
                .split()
            )
            > self.max_words
        ):
            raise ValueError("too long")
        summary = " ".join([word.rstrip(".") for word in words if word != "hush"][:3])
        return (
            Completion([Choice(summary and f"{summary}.")])
            if request.task == "summary"
            else completion
        )


def crash_on_first_attempt(recorder: EventRecorder):
    """Return a pass-through function that kills the worker after the last batch of a task's first attempt."""

    def pass_through(batches):
        recorder.add("attempt", attempt := TaskContext.get().attemptNumber())
        yield from batches
        if attempt == 0:
            os._exit(1)

    return pass_through
