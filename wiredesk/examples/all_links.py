"""Wire feed types for multipart stories. Use as ``{**BUILT_IN, **WIRES_WITH_ALL_LINKS}``.

Each story combines all of an entry's enclosures in link order and is deferred until all arrive.
"""

from dataclasses import replace

from wiredesk.mappings import BUILT_IN

WIRES_WITH_ALL_LINKS = {
    name: replace(BUILT_IN[name], loads_all_links=True) for name in ("AP", "APV")
}
