"""Licence recognition by known sentences and ordered rules.

Every sentence of a text is normalised and looked up among the sentences of known licences.  The
identifiers found, in the order of the text, are matched against each licence's rule, which is
an ordered list of identifiers; other sentences may stand between them.

The default table covers the texts and common notices of MIT, ISC, BSD-2-Clause, BSD-3-Clause,
Apache-2.0, GPL-2.0, GPL-3.0, LGPL-2.1, LGPL-3.0, AGPL-3.0, MPL-2.0, zlib, BSL-1.0, Unlicense,
CC0-1.0, CC-BY-4.0, CC-BY-SA-4.0 and CC-BY-NC-4.0, and "All rights reserved".  Versions of the GNU
licences are not told apart by whether later ones are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit-name": "Released under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                 "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl-name": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "reserved": "All rights reserved",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl2-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl3-grant": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
                  "and redistribute it freely, subject to the following restrictions",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc-by-title": "Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "cc-by-nc-title": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
}
# Other wordings of a sentence; * stands for up to 120 characters, such as a name.
ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission"
VARIANTS = {
    "bsd-names": [f"Neither the name * {ENDORSE}", f"nor the names of * {ENDORSE}", f"The name * {ENDORSE.replace('may be', 'may not be')}"],
    "isc-grant": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies"],
    "gpl-warranty": ["* distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                     "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "mpl-copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"],
    # From "you can" on, as what stands before it differs and may end in a colon, which ends a sentence.
    **{grant: [own := SENTENCES[grant][SENTENCES[grant].index("you can"):], f"* {own}",
               "* " + own.replace("either ", "").replace(", or (at your option) any later version", ""),
               own.replace("either ", "").replace(", or (at your option) any later version", "")]
       for grant in ("gpl-grant", "gpl2-grant", "lgpl2-grant", "lgpl3-grant", "agpl3-grant")},
}
# What a text must hold, in this order, to be under a licence.
RULES = {
    "MIT": [["mit-grant", "mit-notice", "mit-warranty"], ["mit-name"]],
    "ISC": [["isc-grant"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "Apache-2.0": [["apache-title", "apache-grant", "apache-copy"], ["apache-grant", "apache-copy"], ["apache-title"], ["apache-name"]],
    "GPL-3.0": [["gpl3-title", "gpl-grant", "gpl-warranty"], ["gpl-grant", "gpl-warranty"], ["gpl3-title"], ["gpl-name"]],
    "GPL-2.0": [["gpl2-title", "gpl2-grant", "gpl-warranty"], ["gpl2-grant", "gpl-warranty"], ["gpl2-title"]],
    "LGPL-2.1": [["lgpl2-title", "lgpl2-grant", "gpl-warranty"], ["lgpl2-grant", "gpl-warranty"], ["lgpl2-title"]],
    "LGPL-3.0": [["lgpl3-grant", "gpl-warranty"], ["lgpl3-title"]],
    "AGPL-3.0": [["agpl3-title", "agpl3-grant", "gpl-warranty"], ["agpl3-grant", "gpl-warranty"], ["agpl3-title"]],
    "MPL-2.0": [["mpl-title", "mpl-grant", "mpl-copy"], ["mpl-grant", "mpl-copy"], ["mpl-title"]],
    "zlib": [["zlib-grant"]],
    "BSL-1.0": [["boost-title"]],
    "Unlicense": [["unlicense-grant"]],
    "CC0-1.0": [["cc0-title"]],
    "CC-BY-4.0": [["cc-by-title"]],
    "CC-BY-SA-4.0": [["cc-by-sa-title"]],
    "CC-BY-NC-4.0": [["cc-by-nc-title"], ["cc-by-nc"]],
    "All rights reserved": [["reserved"]],
}
# What notices call a licence, besides its identifier.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"], "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"], "zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"], "Unlicense": ["Unlicense"], "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
for _licence, _names in NAMES.items():
    _notice = next((rule[0] for rule in RULES[_licence] if rule[0] in ("mit-name", "apache-name", "gpl-name", "cc-by-nc")), f"{_licence}-name")
    if _notice not in SENTENCES:
        SENTENCES[_notice] = f"Licensed under the {_names[0]}"
        RULES[_licence].append([_notice])
    VARIANTS[_notice] = [f"{start} under {the}{name}" for name in [*_names, _licence] for the in ("", "the ", "a ", "the terms of the ")
                         for start in ("Licensed", "Released", "Distributed", "* is licensed", "* is released", "* is distributed", "* are licensed")]
    VARIANTS[_notice] += [f"SPDX-License-Identifier: {_licence}{end}" for end in ("", "-only", "-or-later")]
BREAK = re.compile(r"(?:[.!?]|(?<!License-Identifier):)(?=\s|$)|\n")
ANY, TAIL = 120, 6
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def normal(sentence: str) -> bytes:
    """A sentence's letters and digits in lower case, all else one blank."""
    return b" ".join(sentence.encode().translate(PLAIN).split())


class LicenceTable:
    """Sentences by identifier, other wordings of them, and the rules of each licence, ready for the search."""

    def __init__(self, sentences: Mapping[str, str], rules: Mapping[str, Sequence[Sequence[str]]],
                 variants: Mapping[str, Sequence[str]] | None = None):
        wordings = [(text, name) for name, texts in (variants or {}).items() for text in texts] + [(text, name) for name, text in sentences.items()]
        self.known = {normal(text): name for text, name in wordings if "*" not in text}
        self.open: dict[bytes, dict[bytes, tuple[re.Pattern, str]]] = {}  # by their last characters
        for text, name in wordings:
            if "*" in text:
                parts = [normal(part) for part in text.split("*")]
                pattern = re.compile((b".{0,%d}" % ANY).join(map(re.escape, parts)), re.DOTALL)
                self.open.setdefault(parts[-1][-TAIL:], {})[pattern.pattern] = pattern, name
        self.longest = max(len(normal(text)) + ANY * text.count("*") for text, _ in wordings)
        self.ordered = sorted(((name, rule) for name, several in rules.items() for rule in several), key=lambda r: -len(r[1]))

    def find(self, sentence: bytes) -> str | None:
        """The identifier of a normalised sentence."""
        return self.known.get(sentence) or next((name for pattern, name in self.open.get(sentence[-TAIL:], {}).values() if pattern.fullmatch(sentence)), None)


LICENCES = LicenceTable(SENTENCES, RULES, VARIANTS)


def known_sentences(text: str, table: LicenceTable = LICENCES) -> Iterator[tuple[str, int, int]]:
    """Identifier, start and end of each known sentence.

    A sentence begins at a line or after a full stop and may run over lines; of those that end at
    one place, the longest is taken.
    """
    start, lines = 0, []  # lines of the sentence so far, with their starts
    for stop in BREAK.finditer(text + "\n"):
        end = stop.start()
        lines.append((start, normal(text[start:end])))
        found, joined = None, b""
        for begin, line in reversed(lines):
            joined = line + b" " + joined if line and joined else line or joined
            if len(joined) > table.longest:
                break
            if line and (name := table.find(joined)):
                found = name, begin, end
        if found:
            yield found
        start = stop.end()
        lines = [x for x in lines[-20:] if x[1]] if stop.group() == "\n" and not found else []


def licences(text: str | None, table: LicenceTable = LICENCES) -> list[tuple[str, int, int]]:
    """Licence, start and end of each match; a sentence serves one licence, longer rules first."""
    left, found = list(known_sentences(text or "", table)), []
    for licence, rule in table.ordered:
        while True:
            used, step = [], 0
            for i, (name, _, _) in enumerate(left):
                if name == rule[step]:
                    used.append(i)
                    step += 1
                    if step == len(rule):
                        break
            if len(used) < len(rule):
                break
            found.append((licence, left[used[0]][1], left[used[-1]][2]))
            left = [x for i, x in enumerate(left) if i not in used]
    return sorted(found, key=lambda f: f[1:])


def scan_licences(docs: DataFrame, table: LicenceTable = LICENCES) -> DataFrame:
    """``(doc_id, licence, start, end)`` for each licence found, with its span in code points.

    Texts without one, null and empty texts return no row; repeated rows return theirs again.
    """

    @F.pandas_udf("array<struct<licence:string,start:long,end:long>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"licence": n, "start": a, "end": b} for n, a, b in licences(t, table)] for t in texts])

    return docs.select("doc_id", F.explode(of("text")).alias("found")).select("doc_id", "found.*")
