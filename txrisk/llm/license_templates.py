"""Default licence name and notice templates for the licence scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text to search for. A match requires all ``key_phrases``, and a full match scores ``strength``."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    strength: float = 1.0

    @classmethod
    def name(cls, label: str, phrase: str) -> "Template":
        """Create a template for a licence name, which must match word for word and is weaker evidence than a notice."""
        return cls(label, phrase, (phrase,), 0.5)


NAME_TEMPLATES = (
    Template.name("mit", "MIT License"),
    Template.name("apache", "Apache License"),
    Template.name("gpl", "General Public License"),
)

# Opening text of the standard file header notices for public licences.
NOTICE_TEMPLATES = (
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    *(
        Template(
            label,
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.",
            (name, f"version {version} of the License"),
        )
        for label, name, version in (
            ("gpl-2.0", "GNU General Public License", "2"),
            ("gpl-3.0", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3.0", "GNU Lesser General Public License", "3"),
            ("agpl-3.0", "GNU Affero General Public License", "3"),
        )
    ),
    *(
        Template(
            f"gpl-{version}.0",
            f"Licensed under the GNU General Public License, version {version}",
            (f"GNU General Public License, version {version}",),
        )
        for version in (2, 3)
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        ("source and binary forms", "must retain the above copyright notice"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "appear in all copies"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        ("Mozilla Public License, v. 2.0",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered software", "public domain"),
    ),
    *(
        template
        for abbreviation, terms in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for template in (
            Template(
                f"cc-{abbreviation.lower()}-4.0",
                f"Licensed under CC {abbreviation} 4.0",
                (f"CC {abbreviation} 4.0",),
            ),
            Template(
                f"cc-{abbreviation.lower()}-4.0",
                f"This work is licensed under a Creative Commons {terms} 4.0 International License",
                (f"Creative Commons {terms} 4.0",),
            ),
        )
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
