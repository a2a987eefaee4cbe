"""Finding licence notices in documents by their rarest words, with DataFrame functions alone.

Licence templates form an index of words and their positions. For each document the
licence words it holds are ranked by how few documents hold them. For every template that
could stand there, the rarest of its words are looked up: a word at place p of the
document and at position q of the template proposes that the template starts at p - q.
Where proposals of different words agree but for a few places, the template's mandatory
key phrase must stand at its position; the share of the template's words found around it
is the score. Notices that were shortened or reworded elsewhere are found as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import let, plain_words

#: Rarest words looked up for each template.
LOOKED_UP = 4
#: Places by which words of a notice may have moved against its template.
SHIFT = 12


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its text, the key phrase that must stand in it, and
    whether it is one of the plain licence names."""

    label: str
    text: str
    phrase: str
    name: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.text.lower())

    @property
    def key(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.phrase.lower())

    @property
    def key_at(self) -> int:
        """Position of the key phrase in the text."""
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


#: The notices by which works are put under common licences.
TEMPLATES = (
    Template("gpl", "GNU General Public License", "GNU General Public License", name=True),
    Template("apache", "Apache License", "Apache License", name=True),
    Template("cc-by", "CC BY", "CC BY", name=True),
    Template("mit", "MIT License", "MIT License", name=True),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License version 3", "GNU General Public License version 3"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", "CC BY 4.0"),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    Template("mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""", "Permission is hereby granted, free of charge"),
    Template("isc-text", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "for any purpose with or without fee is hereby granted"),
    Template("bsd-text", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""", "Redistribution and use in source and binary forms"),
    Template("apache-2.0-text", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""", "you may not use this file except in compliance with the License"),
    Template("gpl-text", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""", "under the terms of the GNU General Public License"),
    Template("mpl-2.0-text", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "subject to the terms of the Mozilla Public License"),
)


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def by_rarity(texts: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """The templates' words, those that the fewest documents hold first. texts: a column words."""
    known = sorted({w for t in templates for w in t.words})
    held = texts.select(F.explode(F.array_intersect(strings(known), "words")).alias("word"))
    count = {r.word: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word at most
    return sorted(known, key=lambda w: (count.get(w, 0), w))


def notices(words: Column, held: Column, template: Template) -> Column:
    """Places where a template stands among ``words``; ``held``: the licence words there, rarest first."""
    whole, key = template.words, template.key
    length = len(key)

    def phrase_at(place: Column) -> Column:
        return reduce(lambda a, b: a & b, (F.get(words, place + k).eqNullSafe(F.lit(w)) for k, w in enumerate(key)))

    def proposals(rare: Column) -> Column:
        """Starts proposed by each looked-up word, in order."""
        places = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(i.alias("place"), w.alias("word")))), lambda x: x.isNotNull())
        return F.array_sort(F.flatten(F.transform(places, lambda x: F.transform(
            F.filter(F.transform(strings(whole), lambda w, q: F.when(w == x["word"], q)), lambda q: q.isNotNull()),
            lambda q: F.struct((x["place"] - q).alias("start"), x["word"].alias("word"))))))

    def agreed(found: Column) -> Column:
        """Starts that the next or the previous proposal, by another word, confirms."""
        if template.name:
            return F.transform(found, lambda x: x["start"])
        near = lambda x, y: F.coalesce((F.abs(x["start"] - y["start"]) <= SHIFT) & (x["word"] != y["word"]), F.lit(False))
        return F.filter(F.transform(found, lambda x, i: F.when(near(x, F.get(found, i + 1)) | near(x, F.get(found, i - 1)), x["start"])), lambda s: s.isNotNull())

    def verified(starts: Column) -> Column:
        """Places of the key phrase at, or a few words off, its position from these starts."""
        shift = 0 if template.name else SHIFT
        tried = F.flatten(F.transform(starts, lambda s: F.sequence(s + template.key_at - shift, s + template.key_at + shift)))
        return F.filter(F.array_distinct(tried), lambda p: (p >= 0) & phrase_at(p))

    def scored(place: Column) -> Column:
        first = F.greatest(place - template.key_at - SHIFT, F.lit(0))
        around = F.slice(words, first + 1, place - first + len(whole) - template.key_at + SHIFT)
        score = F.lit(1.0) if template.name else F.size(F.array_intersect(strings(whole), around)) / len(set(whole))
        return F.struct(F.lit(template.label).alias("label"), F.lit(template.name).alias("name"), place.alias("start"), (place + length).alias("end"), score.alias("score"))

    found = let(let(let(F.slice(F.array_intersect(held, strings(whole)), 1, LOOKED_UP), proposals), agreed), verified)
    possible = F.size(F.array_intersect(strings(key), held)) == len(set(key))
    return F.when(possible, F.transform(found, scored)).otherwise(F.array().cast("array<struct<label:string,name:boolean,start:int,end:int,score:double>>"))


def license_scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in each text.

    Returns one row per input row, repeated rows included: ``id``, ``words`` (count) and
    ``found``, a list of the places where a template's key phrase stands: label, name (a
    plain licence name), start and end (word places of the phrase, from 0) and score
    (share of the template's words that stand around the phrase). Plain names are found
    wherever they stand. Null and empty texts have no words; an empty table gives no rows."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), plain_words(F.col(f"`{text_col}`")).alias("words"))
    ranked = strings(by_rarity(texts, templates))

    def scan(words: Column) -> Column:
        found = let(F.array_intersect(ranked, words), lambda held: F.flatten(F.array(*(notices(words, held, t) for t in templates))))
        return F.struct(F.size(words).cast("bigint").alias("words"), found.alias("found"))

    return texts.select("id", let(F.col("words"), scan).alias("x")).select("id", "x.*")
