"""Licence notices in documents: Dice coefficient over word bigrams against templates.

Texts are read as lower-case words, so line breaks and comment signs do not matter.
A stretch of a text can reach a Dice coefficient d with a template of b bigrams
only if they share d / (2 - d) * b of them, so stretches are looked for only where a
text has that many.  Each begins and ends with a bigram of the template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GNU = (("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"))


def _gnu_notices() -> tuple[tuple[str, str], ...]:
    """The notices that the GNU licences recommend, for each licence and version."""
    found = []
    for short, name, version in _GNU:
        spdx = f"{short}-{version if '.' in version else version + '.0'}"
        title = f"GNU {name} Public License"
        free = f"is free software: you can redistribute it and/or modify it under the terms of the {title}"
        found += [(f"{spdx}-only", f"This work is licensed under the {title}, version {version}."),
                  (f"{spdx}-or-later", f"This work is licensed under the {title}, version {version} or later.")]
        for what in ("program", "library"):
            found += [(f"{spdx}-or-later", f"This {what} {free} as published by the Free Software Foundation, either "
                                           f"version {version} of the License, or (at your option) any later version."),
                      (f"{spdx}-only", f"This {what} {free} as published by the Free Software Foundation, "
                                       f"version {version} of the License."),
                      (f"{spdx}-only", f"This {what} {free} version {version} as published by the Free Software "
                                       "Foundation.")]
    return tuple(found)


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.")

#: Short notices and opening passages of common licences, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    *_gnu_notices(),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order; a single word has none."""
    # Pairing with the array less its first word leaves a last pair without partner.
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_compact(pairs)


def _without_overlaps(places: Column) -> Column:
    """Of places that overlap, the one that shares most with its template."""
    def add(kept: Column, place: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (F.when(last.isNull() | (last["until"] < place["since"]), F.concat(kept, F.array(place)))
                .when(place["rank"] > last["rank"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(place)))
                .otherwise(kept))
    return F.aggregate(F.array_sort(places), F.slice(places, 1, 0), add)


def find_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = 0.85) -> DataFrame:
    """Licences that documents name: ``doc_id``, ``license``, ``dice`` and ``n_places``.

    A place is a stretch of the text whose Dice coefficient with a template is at
    least ``least``; a bigram that the template lacks counts each time it stands there.  Where places
    overlap, the one that shares most bigrams with its template counts; ``dice`` is the best of the
    document's places.  Null and empty texts have none; rows that share a doc_id are one document.
    """
    spark = documents.sparkSession
    numbered = [(number, *template) for number, template in enumerate(templates)]
    known = (spark.createDataFrame(numbered, "number int, license string, notice string")
             .select("number", "license", _bigrams(_words(F.col("notice"))).alias("all"))
             .select("number", "license", F.size("all").alias("n"), F.array_distinct("all").alias("theirs")).where("n > 0")
             .withColumn("needed", F.ceil(F.size("theirs") * (least / (2 - least)) - 1e-9)))
    # Fixed, small tables: all templates in one row, and a row for each of their bigrams.
    every = known.agg(F.collect_list(F.struct("number", "theirs", "needed")).alias("templates"),
                      F.array_distinct(F.flatten(F.collect_list("theirs"))).alias("any"))
    by_bigram = known.select("number", "license", "n", F.size("theirs").alias("distinct"), F.explode("theirs").alias("bigram"))
    texts = (documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              F.explode(F.array(_bigrams(_words(F.col("text"))))).alias("ours"))
             .join(F.broadcast(every))
             # Exploding one value keeps Spark from computing it again wherever it is used.
             .select("doc_id", "row", "ours", "templates", F.explode(F.array(F.array_intersect("ours", "any"))).alias("shared")))
    likely = F.transform(F.filter("templates", lambda t: (F.size("shared") >= t["needed"]) & (
        F.size(F.array_intersect("shared", t["theirs"])) >= t["needed"])), lambda t: t["number"])
    # One small row for each place where the text has a bigram of a likely template.
    hits = (texts.select("doc_id", "row", "ours", F.explode(F.array(likely)).alias("likely")).where(F.size("likely") > 0)
            .select("doc_id", "row", "likely", F.posexplode("ours").alias("since", "bigram"))
            .join(F.broadcast(by_bigram), "bigram").where(F.array_contains("likely", F.col("number"))))
    # No stretch that is similar enough holds more of them than this.
    most = lambda bigrams: F.ceil(bigrams * ((2 - least) / least)).cast("int")
    longest = max((len(re.split(r"[\W_]+", notice)) for _, notice in templates), default=1)
    ahead = F.collect_list(F.struct(F.col("since").alias("at"), "bigram")).over(
        Window.partitionBy("row", "number").orderBy("since").rowsBetween(0, int(longest * (2 - least) / least) + 1))
    begins = hits.select("doc_id", "row", "number", "license", "n", "distinct", "since", F.slice(ahead, F.lit(1), most(F.col("n"))).alias("ahead"))
    # The end that fits best if no bigram is repeated; the coefficient is then computed exactly.
    end = F.array_max(F.transform("ahead", lambda hit, i: F.struct(
        (2 * F.least(i + 1, F.col("n")) / (hit["at"] - F.col("since") + 1 + F.col("n"))).alias("about"),
        hit["at"].alias("until"), (i + 1).alias("hits"))))
    stretches = begins.withColumn("end", end).select(
        "doc_id", "row", "license", "distinct", "since", "end.until", "end.hits",
        F.size(F.array_distinct(F.transform(F.slice("ahead", F.lit(1), F.col("end.hits")), lambda hit: hit["bigram"]))).alias("shared"))
    dice = 2 * F.col("shared") / (F.col("until") - F.col("since") + 1 - F.col("hits") + F.col("shared") + F.col("distinct"))
    places = (stretches.withColumn("dice", dice).where(F.col("dice") >= least)
              .groupBy("doc_id", "row").agg(F.collect_list(F.struct(
                  "since", "until", F.struct("shared", "dice", "license").alias("rank"))).alias("places")))
    return (places.select("doc_id", F.explode(_without_overlaps(F.col("places"))).alias("place"))
            .groupBy("doc_id", F.col("place.rank.license").alias("license"))
            .agg(F.max("place.rank.dice").alias("dice"), F.count(F.lit(1)).alias("n_places")))
