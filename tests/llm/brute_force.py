"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import regex
import xxhash

from newsrisk.llm import license_rules as legal


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def jensen_shannon(left: list[float], right: list[float]) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob > 0)

    return (
        abs(
            entropy((p + q) / 2 for p, q in zip(left, right))
            - (entropy(left) + entropy(right)) / 2
        )
        ** 0.5
    )


def quality_verdicts(docs: list[tuple[str, str]]) -> list[list]:
    """Return [kept, reference_lang, class_distance, word_distance] for each (text, lang) pair. Latin script only."""
    char_classes = [
        r"\p{Lu}\p{Lt}",
        r"\p{N}",
        ".,;:、。，",
        "!?¡¿",
        r"'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
        r" \t-\r",
    ]
    char_classes += [r"\p{Ll}\p{Lo}\p{Lm}\p{M}"]
    hashes = {text: xxhash.xxh64_intdigest(text.encode(), 42) for text, _ in docs}
    word_counts = {text: Counter(split_words(text)) for text in hashes}
    class_freqs = {
        text: [
            len(regex.findall(f"[{char_class}]", text)) / max(len(text), 1)
            for char_class in char_classes
        ]
        for text in hashes
    }

    def compute_histograms(text: str, common_words: list[str]) -> list[list[float]]:
        word_freqs = [
            word_counts[text][word] / max(word_counts[text].total(), 1)
            for word in common_words
        ]
        return [[*freqs, 1 - sum(freqs)] for freqs in (class_freqs[text], word_freqs)]

    def build_reference(texts: list[str], common_words: list[str]) -> tuple:
        means = [
            np.mean(rows, axis=0)
            for rows in zip(*(compute_histograms(text, common_words) for text in texts))
        ]
        return common_words, means, sum(word_counts[text].total() for text in texts)

    def compare_to_reference(
        text: str, common_words: list[str], means: list, reference_size: int
    ) -> list:
        n_words = word_counts[text].total()
        distances = list(
            map(jensen_shannon, compute_histograms(text, common_words), means)
        )
        sampling_noise = (
            1.5 / (8 * math.log(2)) * (1 / max(n_words, 1) + 1 / reference_size)
        )
        excess = [
            distance**2 - threshold**2 - sampling_noise * n
            for distance, threshold, n in zip(distances, (0.15, 0.22), (7, 20))
        ]
        return [
            excess[1],
            not (
                (n_words >= 30 and excess[0] > 0) or (n_words >= 80 and excess[1] > 0)
            ),
            *distances,
        ]

    groups = defaultdict(list)
    references = defaultdict(dict)
    for text, lang in docs:
        groups[hashes[text] >> 63, lang or "und"].append(text)
    for (fold, lang), group in groups.items():
        term_counts = Counter(word for text in group for word in split_words(text))
        bucket_counts = Counter(
            word
            for word, _ in {
                (word, hashes[text] % 64)
                for text in group
                for word in word_counts[text]
            }
        )
        common_words = sorted(
            (word for word in term_counts if bucket_counts[word] > 1),
            key=lambda w: (-bucket_counts[w], -term_counts[w], w),
        )[:20]
        valid_texts = [text for text in set(group) if not base_counts(text)[-1]]
        initial_reference = build_reference(valid_texts, common_words)
        if common_words and (
            accepted := [
                text
                for text in valid_texts
                if compare_to_reference(text, *initial_reference)[1]
            ]
        ):
            references[1 - fold][lang] = build_reference(accepted, common_words)

    results = []
    for text, _ in docs:
        lang_references = references[hashes[text] >> 63]
        dominant_lang = max(
            sorted(lang_references), key=lambda lang: lang_references[lang][2]
        )
        candidate_langs = [
            lang
            for lang in lang_references
            if lang == dominant_lang
            or word_counts[text].keys() & lang_references[lang][0]
        ]
        (_, passed, *distances), lang = min(
            (compare_to_reference(text, *lang_references[lang]), lang)
            for lang in candidate_langs
        )
        results.append([bool(passed) and not base_counts(text)[-1], lang, *distances])
    return results


def deduplicate_lines(texts: list[list[str]], min_chars: int) -> list[list[str]]:
    """Remove blank lines and every block of at least ``min_chars`` characters that occurs in an earlier text."""
    seen_blocks, deduplicated = set(), []
    for text in texts:
        lines = tuple(line for line in text if line)
        spans = [(start, end) for end in range(len(lines) + 1) for start in range(end)]
        blocks = {
            span: lines[slice(*span)]
            for span in spans
            if len("".join(lines[slice(*span)])) >= min_chars
        }
        duplicate_indices = {
            index
            for span, block in blocks.items()
            if block in seen_blocks
            for index in range(*span)
        }
        deduplicated.append(
            [line for index, line in enumerate(lines) if index not in duplicate_indices]
        )
        seen_blocks.update(blocks.values())
    return deduplicated


def sentence_ids(sentence: str) -> list[str]:
    """Return the identifiers that match a normalised sentence, or ["unknown"] if none do."""
    matches = (
        (regex.search(rf"(?<!\S)(?:{sentence_pattern})(?!\S)", sentence), name)
        for name, sentence_pattern in legal.SENTENCE_PATTERNS.items()
    )
    hits = [(match.end(), [name]) for match, name in matches if match]
    license_ids = []
    clauses = [
        (prefix, clause)
        for prefix in (legal.LICENSE_FIELD_PATTERN, legal.GRANT_PATTERN)
        for clause in regex.split(prefix, sentence)[1:]
    ]
    for prefix, candidate in (
        (prefix, part)
        for prefix, clause in clauses
        for part in regex.split(legal.CONJUNCTION_PATTERN, clause)
    ):
        candidate = regex.sub("^(the|an?) ", "", candidate)
        is_explicit = prefix == legal.LICENSE_FIELD_PATTERN or (
            " " not in candidate and "licens" in sentence
        )
        for name, pattern in (
            legal.LICENSE_NAME_PATTERNS.items()
            if is_explicit or not regex.match(legal.AMBIGUOUS_NAME_PATTERN, candidate)
            else ()
        ):
            if match := regex.match(
                rf"(?:{pattern})(?= |v?\d|$)(?:{legal.VERSION_PATTERN})?", candidate
            ):
                major, minor, or_later = match.groups()
                license_ids += filter(
                    None,
                    [
                        f"names-{name}",
                        major and f"v{major}.{minor or 0}",
                        or_later and "or-later",
                    ],
                )
                break
    if license_ids:
        hits.append(
            (
                regex.search(
                    f"{legal.LICENSE_FIELD_PATTERN}|{legal.GRANT_PATTERN}", sentence
                ).end(),
                license_ids,
            )
        )
    return [name for _, names in sorted(hits) for name in names] or ["unknown"]


def detect_licenses(text: str) -> list[str]:
    """Match each rule against the sentence identifiers at every offset, consuming the identifiers it matches."""
    boundary_pattern = r"(?i)[.!?](?<!\b(?:v|inc|ltd|co)\.)[\"')]?\s|\n[^\w\n]*\n|: *\n|\n(?=[^\w\n]*licen[sc]e:)"
    sentences = (part.lower() for part in regex.split(boundary_pattern, text))
    expanded = (
        re.sub(r"(\d)\+", r"\1 or later ", s)
        for s in sentences
        if re.search("|".join(legal.LEGAL_STEMS), s)
    )
    normalised = (
        " ".join(re.findall(r"(?:[^\W_]|©)+", part)).replace("licenc", "licens")
        for part in expanded
    )
    ids = [name for sentence in normalised for name in sentence_ids(sentence)]
    licenses = []
    for rule in (*legal.LICENSE_RULES, *legal.FALLBACK_RULES):
        for start in range(
            0 if licenses and rule in legal.FALLBACK_RULES else len(ids)
        ):
            end = start
            for token in rule.sentences.split():
                if ids[end : end + 1] == [token.rstrip("?")]:
                    end += 1
                elif not token.endswith("?"):
                    break
            else:
                ids[start:end] = [None] * (end - start)
                licenses.append(rule.license)
    return list(dict.fromkeys(licenses))


def compute_mix_targets(
    sizes: dict,
    weights: dict,
    budget_fraction: Fraction = Fraction(1),
    max_epochs: int = 3,
) -> dict:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds ``max_epochs``."""
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, Fraction(0)),
        budget_fraction * sum(sizes.values()),
        set(weights) & set(sizes),
    )
    while uncapped:
        targets |= {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets |= {source: Fraction(max_epochs * sizes[source]) for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def count_sampled_words(docs: list[tuple[int, str]], budget: int) -> Counter:
    """Count sampled words per document, cycling through one source in hash order until the budget is reached."""

    def sort_key(doc: tuple[int, str]) -> int:
        seed = 42
        for part in (struct.pack("<i", 0), struct.pack("<q", doc[0]), doc[1].encode()):
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed ^ 2**63

    return Counter(
        islice(
            cycle(
                [
                    doc_id
                    for doc_id, text in sorted(docs, key=sort_key)
                    for _ in split_words(text)
                ]
            ),
            budget,
        )
    )


def split_sentences(text: str) -> list[str]:
    joined = regex.sub(
        r"(?<=(?<!\p{L})\p{L})[^\p{L}\n]\P{L}?(?=\p{L}(?!\p{L}))", "", text.lower()
    )
    lines = re.sub(r"[.!?] |[\t-\r]", "\n", joined)
    return re.findall(r"[^ \n].*", regex.sub(r"[^ \n\p{L}\p{M}]", "", lines))


def find_valid_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
        )
        or "0",
        2,
    )


def smallest_reachable(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            small, large = sorted((components[left], components[right]), key=len)
            large |= small
            components |= dict.fromkeys(small, large)
    return {node: min(component) for node, component in components.items()}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Find connected components using the pairwise Hamming distances of unsigned fingerprints."""
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return smallest_reachable(
        ids,
        [
            (doc_id, ids[index])
            for doc_id, indices in zip(ids, neighbours)
            for index in indices
        ],
    )


def chunk_tokens(
    tokenizer, text: str | None, capacity: int, eos_id: int
) -> list[tuple[int, int, int, int]]:
    """Return (piece, start, length, checksum of the token ids) for each chunk."""
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
    chunks = [
        token_ids[start : start + capacity]
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (
            index,
            index * capacity,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for index, chunk in enumerate(chunks)
    ]


def bins(lengths: list[int], capacity: int) -> list[list[int]]:
    pending = sorted(lengths, reverse=True)
    packed_bins = []
    while pending:
        if 3 * (item := pending.pop(0)) > capacity:
            paired_items = [
                other
                for other in pending
                if capacity < 3 * other and item + other <= capacity
            ][:1]
            packed_bins.append(
                [item, *(pending.pop(pending.index(other)) for other in paired_items)]
            )
        elif candidate_bins := [
            items for items in packed_bins if sum(items) + item <= capacity
        ]:
            max(candidate_bins, key=sum).append(item)
        else:
            packed_bins.append([item])
    return packed_bins


def ngram_profile(texts: list[str], profile_size: int) -> list[str]:
    padded_words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def out_of_place_distance(
    doc_profile: list[str], lang_profile: list[str], profile_size: int
) -> int:
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else profile_size
        for rank, ngram in enumerate(doc_profile)
    )


def edit_distance(left: str, right: str) -> int:
    """Return the edit distance using only insertions and deletions."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(prev_row[j - 1] if a == b else 1 + min(prev_row[j], row[-1]))
    return row[-1]


def piecewise_fingerprint(text: str) -> str:
    """Compute the piecewise hash, hashing each window from scratch and re-chunking for each candidate block size."""
    data, hashes = text.encode(), []
    for end in range(1, len(data) + 1):
        hashes.append(1)
        for byte in data[max(end - 7, 0) : end].rjust(7, b"\0"):
            hashes[-1] = (hashes[-1] + byte) * 0x9E3779B1 % 2**32

    def hash_chunks(block_size: int) -> list[str]:
        boundaries = sorted(
            {
                0,
                len(data),
                *(
                    end
                    for end, value in enumerate(hashes, 1)
                    if value * block_size < 2**32
                ),
            }
        )
        checksums = (
            zlib.crc32(data[start:end]) % 4096
            for start, end in zip(boundaries, boundaries[1:])
        )
        return [
            base64.b64encode(checksum.to_bytes(3)).decode()[2:]
            for checksum in checksums
        ]

    block_size = next(
        2**n
        for n in range(1, 34)
        if 64 * 2**n >= len(data) and len(hash_chunks(2**n)) <= 128
    )
    for _ in range(3):
        if (
            block_size > 2
            and len(hash_chunks(block_size)) < 16
            and len(hash_chunks(block_size // 2)) <= 128
        ):
            block_size //= 2
    return f"{block_size}:{''.join(hash_chunks(block_size))}:{''.join(hash_chunks(2 * block_size))}"


def merkle_leaf(*fields) -> str:
    length_prefixed = (
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in fields
    )
    return hashlib.sha256("".join(length_prefixed).encode()).hexdigest()


def merkle_tree(
    digests: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build the tree level by level in memory and return its root and each leaf's inclusion proof."""
    proofs, positions = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        sibling_groups = [
            digests[start : start + arity] for start in range(0, len(digests), arity)
        ]
        for proof, position in zip(proofs, positions):
            siblings = sibling_groups[position // arity]
            proof.append(
                (
                    "".join(siblings[: position % arity]),
                    "".join(siblings[position % arity + 1 :]),
                )
            )
        digests = [
            hashlib.sha256("".join(siblings).encode()).hexdigest()
            for siblings in sibling_groups
        ]
        positions = [position // arity for position in positions]
    return digests[0], proofs


def merkle_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (id, source, position, leaf, subroot, root, proof) per row. Rows must start with id and source."""
    leaves = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[1] is not None, (row[1] or "").encode())
    ):
        leaves[row[1]].append((row[0] is not None, row[0], merkle_leaf(*row)))
    trees = {
        source: merkle_tree([leaf for *_, leaf in sorted(source_leaves)], arity)
        for source, source_leaves in leaves.items()
    }
    root, subroot_proofs = merkle_tree(
        [subroot for subroot, _ in trees.values()], arity
    )
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for (source, (subroot, proofs)), subroot_proof in zip(
            trees.items(), subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(sorted(leaves[source]))
    ]


def phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count the n-grams in (text, lang) rows, keyed by language and word tuple."""
    counts = Counter()
    for text, lang in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(min(max_words, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:end])
                for start, end in spans
            )
    return counts


def collocations(
    rows: list[tuple],
    max_words=4,
    min_count=30,
    subsuming_percent=80,
    per_language=2000,
) -> list[tuple]:
    """Return (lang, rank, phrase, a, l, r, n, score) for the top collocations in each language."""
    counts = phrase_counts(rows, max_words)
    max_superphrase_counts = Counter()
    results_by_lang = defaultdict(list)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    for (lang, phrase), phrase_count in candidates.items():
        for subphrase in {
            phrase[start:end] for end in range(len(phrase) + 1) for start in range(end)
        } - {phrase}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], phrase_count
            )
    for (lang, phrase), phrase_count in candidates.items():
        splits = [
            (k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        score, _, left, right = min(
            (2_000_000 * phrase_count // (left + right), k, left, right)
            for k, left, right in splits
        )
        if (
            100 * max_superphrase_counts[lang, phrase]
            < subsuming_percent * phrase_count
        ):
            results_by_lang[lang].append(
                (" ".join(phrase), phrase_count, left, right, counts[lang, ()], score)
            )
    return [
        (lang, rank, *row)
        for lang in sorted(results_by_lang)
        for rank, row in enumerate(
            sorted(results_by_lang[lang], key=lambda r: (-r[5], -r[1], r[0].encode()))[
                :per_language
            ],
            1,
        )
    ]


def tree_matching_score(left, right) -> int:
    """Return the best matching score over all order-preserving alignments of the child nodes."""

    def score_children(left_runs: list, right_runs: list) -> int:
        if not left_runs or not right_runs:
            return 0
        paired_score = tree_matching_score(
            left_runs[0][0], right_runs[0][0]
        ) + score_children(left_runs[1:], right_runs[1:])
        return max(
            paired_score,
            score_children(left_runs[1:], right_runs),
            score_children(left_runs, right_runs[1:]),
        )

    return (
        1 + (left.name == right.name) + score_children(left.runs, right.runs)
        if left.tag == right.tag
        else 0
    )
