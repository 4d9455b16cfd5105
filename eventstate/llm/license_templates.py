"""Names, standard notices and citation templates for common licence families."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family's ``names`` (at least two words each) and standalone ``notices``."""

    names: tuple[str, ...]
    notices: tuple[str, ...]


def _build_gnu_family(name: str, abbrev: str) -> LicenseFamily:
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation"
    )
    names = (
        name,
        f"GNU {abbrev}",
        f"{abbrev} License",
        f"the {abbrev}v2",
        f"the {abbrev}v3",
    )
    return LicenseFamily(names, (notice, f"SPDX-License-Identifier: {abbrev}"))


def _build_creative_commons_family(name: str, abbrev: str) -> LicenseFamily:
    names = (f"Creative Commons {name}", f"CC {abbrev}")
    return LicenseFamily(names, (f"creativecommons.org/licenses/{abbrev}",))


FAMILIES = {
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL"),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache 2.0 License"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "SPDX-License-Identifier: Apache",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "SPDX-License-Identifier: BSD",
        ),
    ),
    "CC-BY": _build_creative_commons_family("Attribution", "BY"),
    "CC-BY-NC": _build_creative_commons_family("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-ND": _build_creative_commons_family("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA": _build_creative_commons_family("Attribution-ShareAlike", "BY-SA"),
    "GPL": _build_gnu_family("GNU General Public License", "GPL"),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    "LGPL": _build_gnu_family("GNU Lesser General Public License", "LGPL"),
    "MIT": LicenseFamily(
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "SPDX-License-Identifier: MPL",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0 License", "Creative Commons Zero", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
        ),
    ),
}

# Templates for citing a licence by name, and version suffixes for the name.
CITATION_TEMPLATES = (
    "{}",
    "Available under a {} license",
    "Distributed under the terms of the {}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Use of this source code is governed by the {}",
)
VERSIONS = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
)

# Placeholder names for licences outside the known families.
UNLISTED_NAMES = ("Unlisted", "Unlisted License", "Other Public License")

# Sentences that share vocabulary with licence text but grant none of the licences above.
HARD_NEGATIVES = (
    "All rights and duties of members are set out in the terms of the club.",
    "Please renew your driver's license before the end of the year.",
    "Seats are reserved for the general public, free of charge.",
    "The Apache web server was updated to version 2.4.",
    "The gnu lives on the open plains, by the source of the river.",
    "The licence is in a separate file that comes with this work.",
    "They studied software at MIT and released their first program there.",
    "Wir fahren mit dem Zug.",
)
