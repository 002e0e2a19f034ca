"""Licence notices as projects print them, with the phrases that no rewording may lose."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that name a licence; every place where one stands is reported.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of the licences' own notices and grants.
TEMPLATES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms",),
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at",
        ("apache license", "2 0"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("gnu general public license",),
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    Template(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        ("gnu affero general public license",),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    Template(
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at",
        ("eclipse public license",),
    ),
    Template("boost", "Distributed under the Boost Software License, Version 1.0", ("boost software license",)),
    Template(
        "zlib",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held"
        " liable for any damages arising from the use of this software",
        ("authors be held liable",),
    ),
    Template(
        "public-domain",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        ("into the public domain",),
    ),
    Template(
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work",
        ("related or neighboring rights",),
    ),
    Template(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("attribution sharealike",),
    ),
    Template(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("attribution noncommercial",),
    ),
    Template("cc-by-sa", "This work is licensed under CC BY-SA 4.0", ("cc by sa",)),
]
