"""Reference implementations of the queries that parse pages or workbooks, one method per query."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import pairwise

from newsrisk.functions.labels import CATEGORIES
from newsrisk.functions.selectors import BASE_PROFILE, EXTENDED_PROFILE
from newsrisk.queries.crawl_sql import RESOLVE_REDIRECTS
from newsrisk.schemas import EVENT_FIELDS
from tests.brute_force import sheets, text
from tests.brute_force.alignment import sparse_alignment
from tests.brute_force.markup import Document
from tests.helpers import run_sql, sha256, table

LINK_COLUMNS = ("batch_id", "row_idx", "url")


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def position(row: dict) -> tuple[int, int]:
    return row["batch_id"], row["row_idx"]


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def standardize_label(label: str | None, labels=CATEGORIES) -> str | None:
    aliases = {name.lower(): name for name in labels} | {
        "transportation": "Transport",
        "labor": "Labour",
    }
    canonical = aliases.get((label or "").strip().lower())
    return canonical if canonical in labels else None


def site_rule(row: dict) -> tuple:
    return row["tag"], [
        condition.values() if condition else [None] * 3
        for condition in row["conditions"] or []
    ]


def score_prediction(category: str, true_category: str | None) -> int | None:
    return 100 * (category.lower() == true_category.lower()) if true_category else None


def mean_score(scores) -> float:
    valid_scores = [score for score in scores if score is not None]
    return float(
        (Decimal(sum(valid_scores)) / max(len(valid_scores), 1)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    )


@cache
def expected(data_dir: str) -> "Expected":
    return Expected(data_dir)


class Expected:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def rows(self, table_name: str) -> list[dict]:
        return table(self.data_dir, table_name)

    @cached_property
    def responses(self) -> list[dict]:
        deduplicated = {row["fetch_id"]: row for row in self.rows("fetch_log")}.values()
        parsed = [row | {"document": Document(row["html"])} for row in deduplicated]
        return sorted(parsed, key=lambda row: (row["fetched_at"], row["fetch_id"]))

    @cached_property
    def pages(self) -> list[dict]:
        return [row for row in self.responses if row["status"] == 200]

    @cached_property
    def articles(self) -> list[dict]:
        extracted = [
            (row, *row["document"].article(EXTENDED_PROFILE)) for row in self.pages
        ]
        complete = [
            (row, title, body) for row, title, body in extracted if title and body
        ]
        return [
            row | {"title": text.clean_text(title), "body": text.clean_text(body)}
            for row, title, body in complete
        ]

    @cached_property
    def by_url(self) -> dict:
        return group_by(self.responses, lambda row: row["url"])

    @cached_property
    def first_calls(self) -> dict:
        calls_by_key = {}
        for call in sorted(
            self.rows("model_calls"),
            key=lambda call: (call["called_at"], call["call_id"]),
        ):
            choice = call["choices"][0] if call["choices"] else None
            if call["error"] is None and choice and choice["text"] is not None:
                calls_by_key.setdefault(
                    (call["task"], call["input_sha256"]),
                    call | {"reply": choice["text"].strip()},
                )
        return calls_by_key

    @cached_property
    def dictionaries(self) -> text.Dictionaries:
        return text.Dictionaries(
            self.rows("gazetteer"), self.rows("lexicon"), self.rows("impact_priors")
        )

    @cached_property
    def truth(self) -> dict:
        return {
            position(row): row["true_category"] for row in self.rows("category_rows")
        }

    @cached_property
    def workbooks(self) -> dict:
        uploads = sorted(
            self.rows("workbook_files"),
            key=lambda row: (row["uploaded_at"], row["file_id"]),
        )
        latest_uploads = {(row["batch_id"], row["kind"]): row for row in uploads}
        headers = {"links": "Links", "truth": "Category"}
        parsed = {
            key: sheets.column(row["content"], headers.get(row["kind"]))
            for key, row in latest_uploads.items()
        }
        return {
            key: (row["file_id"], *parsed[key]) for key, row in latest_uploads.items()
        }

    def calls_for(self, body: str) -> list[dict]:
        summary, location = (
            self.first_calls[task, sha256(body)] for task in ("summary", "location")
        )
        category = self.first_calls["category", sha256(summary["reply"])]
        impact = self.first_calls[
            "impact", sha256(category["reply"] + "\n" + summary["reply"])
        ]
        return [summary, location, category, impact]

    def by_model(self, body: str) -> tuple | None:
        try:
            *replies, impact = (call["reply"] for call in self.calls_for(body))
        except KeyError:
            return None
        return *replies, *text.parse_impact(impact)

    def offline(self, body: str) -> tuple:
        summary = text.lead_summary(body)
        category = self.dictionaries.category(summary)
        return (
            summary,
            self.dictionaries.location(body),
            category,
            *self.dictionaries.impact(summary, category),
        )

    def tries(self, url: str | None, skip: int):
        """Yield each fetch attempt's responses and whether the attempt ends in an exception."""
        for attempt in range(skip, skip + 3):
            chain, next_url = {}, url
            while self.by_url.get(next_url) and next_url not in chain:
                chain[next_url] = response = self.by_url[next_url][: attempt + 1][-1]
                next_url = (
                    response["redirect_to"]
                    if response["status"] in (301, 302, 303, 307, 308)
                    else None
                )
            if any(
                len(self.by_url[visited_url]) > attempt
                for visited_url in chain
                if visited_url == url or not skip
            ):
                yield list(chain.values()), next_url is not None or response[
                    "status"
                ] is None

    def outcome(
        self, link: dict, enrich=None, profile=EXTENDED_PROFILE, skip=0
    ) -> dict:
        result = (
            link
            | dict.fromkeys(["fetch_id", *EVENT_FIELDS])
            | {"attempts": 0, "seconds": 0.0}
        )
        result["reject_reason"] = "fetch_error"
        for responses, is_exception in self.tries(link["url"], skip):
            response = responses[-1]
            title, body = response["document"].article(profile)
            reject_flags = {
                "fetch_error": is_exception,
                "bad_status": response["status"] != 200,
            }
            reject_flags |= {"no_title": not title, "no_body": not body}
            result["reject_reason"] = next(
                (reason for reason, applies in reject_flags.items() if applies), None
            )
            result["fetch_id"] = response["fetch_id"]
            result["attempts"] += 1
            result["seconds"] += sum(row["elapsed_s"] or 0 for row in responses)
            if result["reject_reason"] is None:
                result["body"] = text.clean_text(body)
                if enrich and (fields := enrich(result["body"])):
                    result.update(zip(EVENT_FIELDS, (text.clean_text(title), *fields)))
                elif enrich:
                    result["reject_reason"] = "model_error"
                break
        return result

    def events(self, links: list[dict], enrich, profile=EXTENDED_PROFILE) -> list[dict]:
        outcomes = [self.outcome(link, enrich, profile) for link in links]
        return [
            select_fields(row, *LINK_COLUMNS, *EVENT_FIELDS)
            for row in outcomes
            if not row["reject_reason"]
        ]

    def scan_workbooks(self):
        return [
            {
                "batch_id": batch_id,
                "kind": kind,
                "row_idx": row_idx,
                "file_id": file_id,
                "value": value,
            }
            for (batch_id, kind), (file_id, _, values) in self.workbooks.items()
            for row_idx, value in enumerate(values)
        ]

    def workbook_inventory(self):
        stats_by_file = {
            file_id: (state, len(values))
            for file_id, state, values in self.workbooks.values()
        }
        for row in self.rows("workbook_files"):
            if row["kind"] in ("links", "truth"):
                state, count = stats_by_file.get(row["file_id"], ("superseded", 0))
                yield select_fields(
                    row, "file_id", "batch_id", "kind", "uploaded_at"
                ) | {"state": state, "rows": count}

    def validate_workbook_batches(self):
        for batch_id in {batch_id for batch_id, _ in self.workbooks}:
            _, links_state, links = self.workbooks.get(
                (batch_id, "links"), (None, "missing", [])
            )
            _, truth_state, truth = self.workbooks.get(
                (batch_id, "truth"), (None, "missing", [])
            )
            unlabelled_count = sum(
                1
                for index, url in enumerate(links)
                if url and not any(truth[index : index + 1])
            )
            yield {
                "batch_id": batch_id,
                "links_state": links_state,
                "truth_state": truth_state,
                "link_count": len(links),
                "truth_count": len(truth),
                "blank_links": links.count(None),
                "unlabelled_links": unlabelled_count,
                "ready": links_state == truth_state == "ok"
                and len(links) == len(truth)
                and not unlabelled_count,
            }

    def _evaluated_run(self, profile):
        by_kind = group_by(self.scan_workbooks(), lambda row: row["kind"])
        truth = {position(row): row["value"] for row in by_kind["truth"]}
        for event in self.events(
            [row | {"url": row["value"]} for row in by_kind["links"]],
            self.by_model,
            profile,
        ):
            label = truth.get(position(event))
            yield event | {
                "true_category": label,
                "score": score_prediction(event["category"], label),
            }

    def evaluated_run_base(self):
        return self._evaluated_run(BASE_PROFILE)

    def evaluated_run_extended(self):
        return self._evaluated_run(EXTENDED_PROFILE)

    def run_named_workbooks(self):
        events = group_by(self.evaluated_run_extended(), lambda row: row["batch_id"])
        for batch in self.validate_workbook_batches():
            batch_id = batch["batch_id"]
            valid_scores = [
                event["score"]
                for event in events[batch_id]
                if event["score"] is not None
            ]
            path = (
                f"run {batch_id}/Final Output.xlsx"
                if batch["links_state"] == "ok"
                else None
            )
            counts = {
                "links": batch["link_count"],
                "events": len(events[batch_id]),
                "scored": len(valid_scores),
            }
            yield {
                "batch_id": batch_id,
                "result_path": path,
                **counts,
                "accuracy_pct": mean_score(valid_scores),
            }

    def evaluated_run_offline(self):
        events = group_by(self.links_to_events_offline(), lambda row: row["batch_id"])
        for batch_id, links in group_by(
            self.rows("link_rows"), lambda row: row["batch_id"]
        ).items():
            scores = [
                score_prediction(event["category"], self.truth.get(position(event)))
                for event in events[batch_id]
            ]
            valid_scores = [score for score in scores if score is not None]
            counts = {
                "links": len(links),
                "events": len(scores),
                "scored": len(valid_scores),
                "correct": valid_scores.count(100),
            }
            yield {
                "batch_id": batch_id,
                **counts,
                "accuracy_pct": mean_score(valid_scores),
            }

    def links_to_events(self):
        return self.events(self.rows("link_rows"), self.by_model)

    def links_to_events_offline(self):
        return self.events(self.rows("link_rows"), self.offline)

    def track_run_progress(self):
        outcomes = [
            self.outcome(link, self.by_model)
            for link in sorted(self.rows("link_rows"), key=position)
        ]
        for slice_no in range(1, 5):
            processed = outcomes[: math.ceil(slice_no * len(outcomes) / 4)]
            events = [row for row in processed if not row["reject_reason"]]
            scores = [
                score_prediction(row["category"], self.truth.get(position(row)))
                for row in events
            ]
            yield {
                "slice_no": slice_no,
                "links_done": len(processed),
                "links_total": len(outcomes),
                "events": len(events),
                "rejected": len(processed) - len(events),
                "attempts": sum(row["attempts"] for row in processed),
                "total_s": float(sum(row["seconds"] for row in processed)),
                "scored": len(scores) - scores.count(None),
                "accuracy_pct": mean_score(scores),
            }

    def link_timings(self):
        for row in (
            self.outcome(link, self.by_model) for link in self.rows("link_rows")
        ):
            if not row["reject_reason"]:
                elapsed_s = row["seconds"] + sum(
                    call["elapsed_s"] or 0 for call in self.calls_for(row["body"])
                )
                yield select_fields(row, *LINK_COLUMNS, "attempts") | {
                    "elapsed_s": elapsed_s
                }

    def follow_moved_links(self):
        redirects = {
            redirect["url"]: redirect
            for redirect in run_sql(RESOLVE_REDIRECTS, self.data_dir)
        }
        for link in self.rows("link_rows"):
            if redirect := redirects.get(link["url"]):
                outcome = self.outcome({"url": redirect["final_url"]})
                yield select_fields(link, *LINK_COLUMNS) | select_fields(
                    redirect, "final_url", "hops"
                ) | select_fields(outcome, "reject_reason")

    def resume_stopped_run(self):
        return self.links_to_events()

    def retry_rejected_links(self):
        for link in self.rows("link_rows"):
            if first_reason := self.outcome(link)["reject_reason"]:
                retried = self.outcome(
                    link | {"first_reason": first_reason}, self.by_model, skip=3
                )
                if not retried["attempts"]:
                    retried["reject_reason"] = first_reason
                yield select_fields(
                    retried,
                    *LINK_COLUMNS,
                    "first_reason",
                    "attempts",
                    "reject_reason",
                    *EVENT_FIELDS,
                )

    def upsert_event_table(self):
        listed_at = {
            position(link): link["listed_at"] for link in self.rows("link_rows")
        }
        existing = [
            row | {"updated_at": row["written_at"], "is_new": False}
            for row in self.rows("past_events")
        ]
        incoming = [
            row | {"updated_at": listed_at[position(row)], "is_new": True}
            for row in self.links_to_events()
        ]
        for rows in group_by(existing + incoming, lambda row: row["url"]).values():
            latest = max(
                rows, key=lambda row: (row["updated_at"], row["is_new"], position(row))
            )
            action = (
                "inserted"
                if all(row["is_new"] for row in rows)
                else "updated" if latest["is_new"] else "kept"
            )
            yield select_fields(
                latest, "url", "batch_id", "row_idx", "updated_at", *EVENT_FIELDS
            ) | {"action": action}

    def compare_backends(self):
        offline_labels = {
            position(event): event["category"]
            for event in self.links_to_events_offline()
        }
        by_label = group_by(
            self.links_to_events(),
            lambda event: standardize_label(self.truth.get(position(event))),
        )
        for label in by_label.keys() - {None}:
            pairs = [
                (standardize_label(event["category"]), offline_labels[position(event)])
                for event in by_label[label]
            ]
            yield {
                "true_label": label,
                "events": len(pairs),
                "model_correct": sum(model_label == label for model_label, _ in pairs),
                "offline_correct": sum(
                    offline_label == label for _, offline_label in pairs
                ),
                "both_correct": pairs.count((label, label)),
                "agree": sum(
                    model_label == offline_label for model_label, offline_label in pairs
                ),
            }

    def align_truth_rows(self):
        truth_by_batch = group_by(
            self.rows("category_rows"), lambda row: row["batch_id"]
        )
        for batch_id, events in group_by(
            self.rows("past_events"), lambda row: row["batch_id"]
        ).items():
            predictions = {
                row["row_idx"]: standardize_label(row["category"]) for row in events
            }
            truth = {
                row["row_idx"]: standardize_label(row["true_category"])
                for row in truth_by_batch[batch_id]
            }
            alignment, gain = sparse_alignment(predictions, truth)
            for row_idx, truth_idx in zip(predictions, map(alignment.get, predictions)):
                truth_fields = {
                    "truth_idx": truth_idx,
                    "true_category": self.truth.get((batch_id, truth_idx)),
                }
                yield {
                    "batch_id": batch_id,
                    "row_idx": row_idx,
                    **truth_fields,
                    "batch_gain": gain,
                }

    def realigned_accuracy(self):
        categories = {
            position(row): row["category"] or "" for row in self.rows("past_events")
        }
        for batch_id, rows in group_by(
            self.align_truth_rows(), lambda row: row["batch_id"]
        ).items():
            aligned = {position(row): row["true_category"] for row in rows}
            yield {
                "batch_id": batch_id,
                "events": len(rows),
                "moved": sum(
                    row["truth_idx"] not in (None, row["row_idx"]) for row in rows
                ),
                "accuracy_pct": mean_score(
                    score_prediction(categories[key], self.truth.get(key))
                    for key in aligned
                ),
                "aligned_accuracy_pct": mean_score(
                    score_prediction(categories[key], aligned[key]) for key in aligned
                ),
            }

    def link_outcomes(self):
        columns = (*LINK_COLUMNS, "attempts", "fetch_id", "reject_reason")
        return [
            select_fields(self.outcome(link), *columns)
            for link in self.rows("link_rows")
        ]

    def run_metrics(self):
        for batch_id, links in group_by(
            map(self.outcome, self.rows("link_rows")), lambda row: row["batch_id"]
        ).items():
            for outcome, rows in group_by(
                links, lambda row: row["reject_reason"] or "kept"
            ).items():
                durations = [row["seconds"] for row in rows]
                yield {
                    "batch_id": batch_id,
                    "outcome": outcome,
                    "links": len(rows),
                    "share": len(rows) / len(links),
                    "attempts": sum(row["attempts"] for row in rows),
                    "total_s": sum(durations),
                    "mean_s": sum(durations) / len(rows),
                    "max_s": max(durations),
                }

    def changed_articles(self):
        for versions in group_by(self.articles, lambda row: row["url"]).values():
            for old, new in pairwise(versions):
                changes = {
                    "title_changed": old["title"] != new["title"],
                    "body_changed": old["body"] != new["body"],
                }
                if any(changes.values()):
                    yield select_fields(new, "fetch_id", "url", "fetched_at") | {
                        "previous_fetch_id": old["fetch_id"]
                    } | changes

    def newest_articles(self):
        return list({row["url"]: row for row in self.articles}.values())

    def category_counts(self):
        groups = group_by(
            self.newest_articles(),
            lambda row: self.dictionaries.category(text.lead_summary(row["body"])),
        )
        for name in CATEGORIES:
            yield {
                "category": name,
                "articles": len(groups[name]),
                "hosts": len({row["host"] for row in groups[name]}),
            }

    def _extracted(self, profile):
        for page in self.pages:
            title, body = page["document"].article(profile)
            yield select_fields(page, "fetch_id", "url") | {
                "raw_title": title,
                "raw_body": body,
            }

    def extract_articles_base(self):
        return self._extracted(BASE_PROFILE)

    def extract_articles_extended(self):
        return self._extracted(EXTENDED_PROFILE)

    def extract_unclosed_paragraphs(self):
        for page in self.rows("pages"):
            title, body_repeated = Document(page["html"]).article(BASE_PROFILE)
            _, body_once = Document(page["html"], close_paragraphs=True).article(
                BASE_PROFILE
            )
            yield select_fields(page, "page_id", "url") | {
                "raw_title": title,
                "body_repeated": body_repeated,
                "body_once": body_once,
            }

    def extract_with_site_rules(self):
        sorted_rules = sorted(
            self.rows("site_rules"),
            key=lambda rule: (rule["priority"], rule["rule_id"]),
        )
        rules_by_host_field = group_by(
            sorted_rules, lambda rule: (rule["host"], rule["field"])
        )
        for page in self.pages:
            texts, rule_ids = {}, {}
            for field in ("title", "body"):
                site_rules = rules_by_host_field[page["host"], field]
                rules = [*map(site_rule, site_rules), *getattr(EXTENDED_PROFILE, field)]
                index, texts[f"raw_{field}"] = page["document"].field(field, rules)
                rule_ids[f"{field}_rule_id"] = (
                    site_rules[index]["rule_id"]
                    if index in range(len(site_rules))
                    else None
                )
            yield select_fields(page, "fetch_id") | texts | rule_ids

    def compare_rule_profiles(self):
        for host, pages in group_by(self.pages, lambda page: page["host"]).items():
            pairs = [
                (
                    page["document"].article(BASE_PROFILE),
                    page["document"].article(EXTENDED_PROFILE),
                )
                for page in pages
            ]
            yield {
                "host": host,
                "pages": len(pairs),
                "complete_base": sum(all(base) for base, _ in pairs),
                "complete_extended": sum(all(extended) for _, extended in pairs),
                "title_differs": sum(
                    base[0] != extended[0] for base, extended in pairs
                ),
                "body_differs": sum(base[1] != extended[1] for base, extended in pairs),
            }

    def selector_rule_coverage(self):
        for field in ("title", "body"):
            selections = [
                page["document"].field(field, getattr(EXTENDED_PROFILE, field))
                for page in self.pages
            ]
            for index, rule in enumerate(getattr(EXTENDED_PROFILE, field)):
                yield {
                    "field": field,
                    "rule_rank": index + 1,
                    "matched": sum(
                        bool(page["document"].texts(rule)) for page in self.pages
                    ),
                    "won": sum(
                        selected_index == index for selected_index, _ in selections
                    ),
                    "won_empty": selections.count((index, "")),
                }

    def layout_drift(self):
        for host, pages in group_by(self.pages, lambda page: page["host"]).items():
            prior_flags = []
            for week, rows in group_by(
                pages, lambda page: week_start(page["fetched_at"])
            ).items():
                complete_flags = [
                    all(row["document"].article(EXTENDED_PROFILE)) for row in rows
                ]
                yield {
                    "host": host,
                    "week": week,
                    "pages": len(complete_flags),
                    "complete": sum(complete_flags),
                    "complete_share": sum(complete_flags) / len(complete_flags),
                    "earlier_share": (
                        sum(prior_flags) / len(prior_flags) if prior_flags else None
                    ),
                    "drifted": 2 * sum(complete_flags) * len(prior_flags)
                    < sum(prior_flags) * len(complete_flags),
                }
                prior_flags += complete_flags
