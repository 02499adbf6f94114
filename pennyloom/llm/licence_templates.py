"""Default text templates for the licence scan, used unless the caller supplies its own."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label and the text to match. Several templates may share a label."""

    label: str
    text: str


# Licence names, which require an exact word-for-word match.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Grant clauses and standard notices of common licences.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the GNU {variant} Public License as published "
            "by the Free Software Foundation",
        )
        for label, variant in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved."),
)
