"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression over hashed word pairs and triples tells
licence families apart, with one class for paragraphs without a notice and
one for licences it doesn't know.  It is trained on notices written in
several ways and set into prose, and its temperature is tuned on notices
kept back.  A family counts only if the paragraph names the licence, with its
version where families differ by it, or holds a template of that family
nearly word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.llm.words import SIGNS, hash_spans, positions, shingle_hashes, text_bytes, word_spans
from folio.session import ship_package

#: Usual wordings of the notices of each family.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "released under the Apache 2.0 license",
                   "SPDX-License-Identifier: Apache-2.0", "under the terms of the Apache License 2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Licensed under the BSD 3-Clause License", "released under the BSD license", "the 2-Clause BSD License",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl-2.0": ["licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0",
                "released under the GPLv2 license"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0",
                "released under the GPLv3 license"],
    "lgpl": ["licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-3.0",
             "released under the LGPL license"],
    "agpl": ["licensed under the GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0",
             "released under the AGPL license"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0",
                "licensed under the Mozilla Public License 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0": ["released under CC0 1.0", "dedicated to the public domain under CC0"],
}
#: Standard notices and headings, as the licences' own texts give them.
STANDARD = {
    "apache-2.0": ["Apache License", "Apache License Version 2.0, January 2004", "available under the Apache License 2.0",
                   "you may not use this file except in compliance with the License"],
    "mit": ["MIT License", "The MIT License (MIT)", "available under the MIT license", "distributed under the MIT license"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "available under the BSD license"],
    "lgpl": ["GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License as published "
             "by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"],
    "agpl": ["GNU Affero General Public License", "under the terms of the GNU Affero General Public License as published "
             "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "mpl-2.0": ["Mozilla Public License Version 2.0", "available under the Mozilla Public License 2.0"],
    "cc-by": ["Creative Commons Attribution 4.0 International", "available under CC BY 4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International", "available under CC BY-SA 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International", "available under CC BY-NC 4.0"],
    "cc0": ["CC0 1.0 Universal", "Creative Commons Zero"],
    **{f"gpl-{n}.0": [f"GNU General Public License version {n}", f"available under the GNU GPL v{n}",
                      "under the terms of the GNU General Public License as published by the Free Software "
                      f"Foundation, either version {n} of the License, or (at your option) any later version"]
       for n in (2, 3)},
}
#: How a text names each licence, in lower case with single blanks.
NAMES = {family: re.compile(name) for family, name in {
    "apache-2.0": r"\bapache(?: software)?(?: licen[sc]e)?,?[- ]*(?:version |v\.? ?)?2(?:\.0)?\b",
    "mit": r"\bmit[- ]licen[sc]e|\blicen[sc]e(?:-identifier)?: ?mit\b|\bunder (?:the )?mit\b",
    "bsd": r"\bbsd\b",
    **{f"gpl-{n}.0": rf"\bgnu (?:general public licen[sc]e|gpl)\b[^0-9]{{0,90}}\b(?:version |v\.? ?){n}\b"
                     rf"|(?<!\w)gpl[- ]?(?:version |v\.? ?)?{n}\b" for n in (2, 3)},
    "lgpl": r"\blgpl|\bgnu (?:lesser|library) general public licen[sc]e",
    "agpl": r"\bagpl|\baffero general public licen[sc]e",
    "mpl-2.0": r"\bmozilla public licen[sc]e[^0-9]{0,12}2\b|\bmpl[- ]?(?:v\.? ?)?2\b",
    "cc-by": r"\bcc[- ]by\b(?![- ](?:sa|nc|nd)\b)|\bcreative commons attribution\b(?![- ]*(?:share|non|no))",
    "cc-by-sa": r"\bcc[- ]by[- ]sa\b|\bcreative commons attribution[- ]*share-?alike",
    "cc-by-nc": r"\bcc[- ]by[- ]nc\b|\bcreative commons attribution[- ]*non-?commercial",
    "cc0": r"\bcc0\b|\bcreative commons zero\b",
}.items()}
#: Talk of licences that names no family above.
OTHERS = ["licensed under the terms of our own license", "released under a proprietary license", "a driver's license",
          "subject to the license agreement", "All rights reserved", "licensed under the Example Public License",
          "this work is licensed under a private agreement", "the license fee", "under the terms of the contract"]
NONE, UNKNOWN = "none", "unknown"
SIZES = (2, 3)
#: Share of a template's word pairs that must be in a paragraph that names no licence.
LEAST_TEMPLATE = 0.8


@dataclass
class LicenceModel:
    names: list[str]
    features: np.ndarray       # sorted hashes of word pairs and triples
    weights: np.ndarray        # features + 1 rows (the last is zero), one column for each class
    bias: np.ndarray
    temperature: float
    templates: list[tuple[str, np.ndarray]]


def named_families(line: str, following: str = "") -> list[str]:
    """Families that ``line`` names; a name that begins there may end in the ``following`` line."""
    line, following = (" ".join(text.lower().split()) for text in (line, following))
    found = {family: name.search(f"{line} {following}") for family, name in NAMES.items()}
    return [family for family, match in found.items() if match and match.start() < len(line)]


def paragraph_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs and triples of all lines, and the line of each."""
    raw, bounds = text_bytes(pa.array(lines, pa.string()))
    starts, ends = word_spans(raw, bounds, SIGNS)
    with np.errstate(over="ignore"):
        words, cuts = hash_spans(raw, starts, ends), np.searchsorted(starts, bounds)
    found = [shingle_hashes(words, cuts, size) for size in SIZES]
    return (np.concatenate([f[0] for f in found]),
            np.concatenate([np.repeat(np.arange(len(lines)), np.diff(f[1])) for f in found]))


def _table(lines: list[str], known: np.ndarray) -> np.ndarray:
    features, owner = paragraph_features(lines)
    at = positions(features, known)
    out = np.zeros((len(lines), len(known) + 1))
    out[owner, at] = 1.0
    return out[:, :-1]


def _chances(scores: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    scores = scores / temperature
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(prose: list[str], rounds: int = 400) -> LicenceModel:
    """Train on the templates, each alone and within lines of ``prose``, and on prose without them."""
    pick = np.random.default_rng(3)
    names = [NONE, UNKNOWN, *TEMPLATES]
    prose = [p for p in prose if "licen" not in p.lower()] or ["plain words of no notice"]
    lines, labels = [], []
    notices = [(text, UNKNOWN) for text in OTHERS] + [
        (t, f) for templates in (TEMPLATES, STANDARD) for f, ts in templates.items() for t in ts]
    for text, family in notices:
        for turn in range(12):
            before, after = (prose[pick.integers(len(prose))] for _ in range(2))
            lines.append(text if turn < 2 else f"{before} {text}. {after}" if turn % 2 else f"{text}. {after}")
            labels.append(names.index(family))
    lines += [prose[i] for i in pick.integers(len(prose), size=len(lines))]
    labels += [0] * (len(lines) - len(labels))
    known = np.unique(paragraph_features([text for text, _ in notices])[0])
    x, y = _table(lines, known), np.eye(len(names))[labels]
    kept_back = np.arange(len(lines)) % 5 == 4
    weights, bias = np.zeros((len(known), len(names))), np.zeros(len(names))
    for _ in range(rounds):
        wrong = (y - _chances(x @ weights + bias))[~kept_back]
        weights += 2.0 * (x[~kept_back].T @ wrong / np.sqrt(len(wrong)) - 0.005 * weights) / 10
        bias += 0.5 * wrong.mean(axis=0)
    scores = x[kept_back] @ weights + bias
    loss = {t: -np.log((_chances(scores, t) * y[kept_back]).sum(axis=1) + 1e-12).mean()
            for t in np.geomspace(0.25, 4, 17)}
    pairs = [(family, np.unique(shingle)) for text, family in notices if family != UNKNOWN
             for shingle in [paragraph_features([text])[0]]]
    return LicenceModel(names, known, np.vstack([weights, np.zeros(len(names))]), bias,
                        float(min(loss, key=loss.get)), pairs)


def _scan(model: LicenceModel):
    fields = ["line", "family", "chance", "agreement", "notice"]

    def run(batches):
        for batch in pieces(batches, "text", 4 << 20):
            lines, owner, number = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                cut = (text or "").split("\n")
                lines += cut
                owner += [row] * len(cut)
                number += range(len(cut))
            features, line = paragraph_features(lines)
            at = positions(features, model.features)
            hit = at < len(model.features)
            pairs = np.unique(np.stack([line[hit], at[hit]], axis=1), axis=0)
            some, place = np.unique(pairs[:, 0], return_inverse=True)
            scores = np.tile(model.bias, (len(some), 1))
            np.add.at(scores, place, model.weights[pairs[:, 1]])
            chances = _chances(scores, model.temperature) if len(some) else scores
            best = chances.argmax(axis=1) if len(some) else np.zeros(0, int)
            rows = []
            for k in np.flatnonzero(best > 0):
                at_line, choice = int(some[k]), int(best[k])
                same_text = at_line + 1 < len(lines) and owner[at_line + 1] == owner[at_line]
                named = [model.names.index(f) for f in
                         named_families(lines[at_line], lines[at_line + 1] if same_text else "")]
                choice = max(named, key=lambda c: chances[k, c], default=choice)
                family, own = model.names[choice], model.features[pairs[place == k, 1]]
                agreement = max((np.isin(t, own).mean() for f, t in model.templates if f == family), default=0.0)
                if family != UNKNOWN and not named and agreement < LEAST_TEMPLATE:
                    family = UNKNOWN
                rows.append((at_line, family, float(chances[k, choice]), float(agreement)))
            source = pa.array([owner[r[0]] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(source), pa.array([number[r[0]] for r in rows], pa.int32()),
                 pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.float64()),
                 pa.array([r[3] for r in rows], pa.float64()), pa.array([lines[r[0]] for r in rows], pa.string())],
                names=["doc_id", *fields])
    return run


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Paragraphs (lines) of ``docs(doc_id, text)`` that hold a licence notice.

    Returns ``(doc_id, line, family, chance, agreement, notice)``: the
    family or ``unknown``, the classifier's chance, the share of the closest
    template that was found, and the whole paragraph.  NULL and empty texts
    have none.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _scan(model), f"doc_id {kind}, line int, family string, chance double, agreement double, notice string")


def train(docs: DataFrame, max_rows: int = 300) -> LicenceModel:
    """Train with prose from at most ``max_rows`` short documents, chosen by a hash of their id."""
    chosen = (docs.where(F.length("text").between(1, 2000)).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct())
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(max_rows).collect()
    return fit([line for row in rows for line in row["text"].split("\n") if line])


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents with a licence notice, and its licence family."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs, train(docs))
