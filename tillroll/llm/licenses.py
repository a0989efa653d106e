"""Licence notices and texts in documents, by similarity to templates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import load

#: Notices, file headers and full texts of common licences, each with the licence it stands for.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("All rights reserved", "All rights reserved."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the '
        'Software, and to permit persons to whom the Software is furnished to do so, subject to the following '
        'conditions: The above copyright notice and this permission notice shall be included in all copies or '
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        'OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE '
        'AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR '
        'OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION '
        'WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.',
    ),
    (
        "BSD-3-Clause",
        'Redistribution and use in source and binary forms, with or without modification, are permitted provided that '
        'the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, '
        'this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the '
        'above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other '
        'materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its '
        'contributors may be used to endorse or promote products derived from this software without specific prior '
        'written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY '
        'EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND '
        'FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE '
        'LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT '
        'LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS '
        'INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT '
        '(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE '
        'POSSIBILITY OF SUCH DAMAGE.',
    ),
    (
        "BSD-2-Clause",
        'Redistribution and use in source and binary forms, with or without modification, are permitted provided that '
        'the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, '
        'this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the '
        'above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other '
        'materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS '
        '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
        'MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR '
        'CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES '
        '(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR '
        'BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, '
        'OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF '
        'ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.',
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        'with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless '
        'required by applicable law or agreed to in writing, software distributed under the License is distributed on '
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        'the specific language governing permissions and limitations under the License.',
    ),
    (
        "Apache-2.0",
        'Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, '
        'REPRODUCTION, AND DISTRIBUTION',
    ),
    (
        "GPL-3.0",
        'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General '
        'Public License as published by the Free Software Foundation, either version 3 of the License, or (at your '
        'option) any later version.',
    ),
    (
        "GPL-2.0",
        'This program is free software; you can redistribute it and/or modify it under the terms of the GNU General '
        'Public License as published by the Free Software Foundation, either version 2 of the License, or (at your '
        'option) any later version.',
    ),
    (
        "LGPL-3.0",
        'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser '
        'General Public License as published by the Free Software Foundation, either version 3 of the License, or (at '
        'your option) any later version.',
    ),
    (
        "AGPL-3.0",
        'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero '
        'General Public License as published by the Free Software Foundation, either version 3 of the License, or (at '
        'your option) any later version.',
    ),
    (
        "GPL-3.0",
        'GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007',
    ),
    (
        "GPL-2.0",
        'GNU GENERAL PUBLIC LICENSE Version 2, June 1991',
    ),
    (
        "MPL-2.0",
        'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was '
        'not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.',
    ),
]


def text_words(text: Column) -> Column:
    """The words of ``text`` across its lines: lower-cased runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: str) -> Column:
    """Pairs of neighbouring words in the array column ``words``, in order."""
    before = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(before, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def of_pairs(placed: Column | str, pairs: Sequence[str]) -> Column:
    """Those of the ``placed`` bigrams that are among ``pairs``."""
    return F.filter(placed, lambda h: h["pair"].isin(sorted(set(pairs))))


def telling_words(pairs: set[str], needed: int) -> set[str]:
    """Words, long ones first, of which any text with ``needed`` of ``pairs`` has at least one."""
    told: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not told.isdisjoint(p.split()) for p in pairs) > len(pairs) - needed:
            break
        told.add(word)
    return told


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licences named in each document: ``doc_id``, ``license``, best ``dice`` and number of matching places, ``lines``.

    Passages of the whole text, of up to about each template's size, are compared with it by the Dice coefficient of
    their distinct word bigrams, however the text is broken into lines.  The best passages begin and end where a run
    of the template's bigrams does, so only those are compared.  Of overlapping passages the most similar one counts.
    Documents without a notice have no row.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "license string, notice string")
    known = known.select("license", text_words(F.col("notice")).alias("words")).select("license", bigrams("words").alias("pairs")).collect()
    ratio = (2 - least) / least
    needed = [math.ceil(len(set(k.pairs)) / ratio - 1e-9) for k in known]
    telling = set().union(*(telling_words(set(k.pairs), n) for k, n in zip(known, needed)))
    rows = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    rows = rows.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(telling)))))
    rows = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), bigrams("words").alias("pairs"))
    placed = F.transform("pairs", lambda p, i: F.struct(i.alias("at"), p.alias("pair")))
    rows = rows.withColumn("hits", of_pairs(placed, [p for k in known for p in k.pairs]))
    matches = [
        F.struct(
            F.lit(k.license).alias("license"),
            F.lit(len(set(k.pairs))).alias("size"),
            F.lit(n).alias("needed"),
            F.lit(math.ceil(len(k.pairs) * ratio)).alias("reach"),
            of_pairs("hits", k.pairs).alias("hits"),
        )
        for k, n in zip(known, needed)
    ]
    rows = rows.select("doc_id", "row", "pairs", F.explode(F.array(*matches)).alias("m")).select("doc_id", "row", "pairs", "m.*")
    rows = rows.where(F.size("hits") >= F.col("needed"))

    def at(index: Column) -> Column:
        return F.get("hits", index)["at"]

    starts = F.filter("hits", lambda h, i: ~at(i - 1).eqNullSafe(h["at"] - 1) & (at(i + F.col("needed") - 1) - h["at"] < F.col("reach")))
    rows = rows.withColumn("start", F.explode(starts["at"]))
    ends = F.filter("hits", lambda h, i: ~at(i + 1).eqNullSafe(h["at"] + 1) & (h["at"] - F.col("start")).between(0, F.col("reach") - 1))
    rows = rows.withColumn("end", F.explode(ends["at"]))
    shared = F.array_distinct(F.filter("hits", lambda h: h["at"].between(F.col("start"), F.col("end")))["pair"])
    passage = F.array_distinct(F.slice("pairs", F.col("start") + 1, F.col("end") - F.col("start") + 1))
    found = rows.withColumn("dice", 2 * F.size(shared) / (F.size(passage) + F.col("size"))).where(F.col("dice") >= least)

    earlier = Window.partitionBy("row").orderBy("start", "end", "license", "dice")
    fresh = F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start"), F.lit(True))
    found = found.select("doc_id", "row", "start", "end", "license", "dice", fresh.cast("int").alias("fresh"))
    found = found.withColumn("place", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    passages = F.sort_array(F.collect_list(F.struct("dice", (F.col("end") - F.col("start")).alias("length"), "license", "start", "end")), asc=False)
    found = found.groupBy("row", "place").agg(F.first("doc_id").alias("doc_id"), passages.alias("passages"))
    best = F.aggregate(
        "passages",
        F.slice("passages", 1, 0),
        lambda kept, p: F.when(F.exists(kept, lambda k: (k.start <= p.end) & (p.start <= k.end)), kept).otherwise(F.concat(kept, F.array(p))),
    )
    best = found.select("doc_id", F.explode(best).alias("best"))
    return best.groupBy("doc_id", "best.license").agg(F.max("best.dice").alias("dice"), F.count("*").alias("lines"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of ``folder``."""
    return scan_licenses(load(spark, folder, "documents"))
