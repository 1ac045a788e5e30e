"""Extract the article from the slots of a single page, given the equivalence classes of its template.

The article's *main container* is the element whose slots hold the most prose. Elements marked as boilerplate are
excluded from that choice, unless they wrap the page's main content. Every slot in the main container is kept, except
boilerplate marked by a tag or a full class, id or role, and records (e.g. comments) after the article's last paragraph.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

from plumecast.llm.page_blocks import (
    HEADING_TAGS,
    BoilerplateSignal,
    Element,
    Page,
    subtree_sums,
)

CONTAINER_TAGS = frozenset(["article", "body", "div", "form", "main", "section", "td"])

_RECORD_TAGS = frozenset(["article", "div", "li"])
_LIST_TAGS = frozenset(["ol", "ul"])
_SECTION_HEADING_TAGS = frozenset(["h1", "h2", "h3"])
# Tags whose text labels the following slots, and so is kept even if it is identical across articles.
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "li", "td", "th"}
# Tags that occur only once per page, and so can override any boilerplate signal.
_LANDMARK_TAGS = frozenset(["h1", "main"])
# Minimum length for a paragraph in an article's header to count as the lead rather than a byline.
_LEAD_CHARS = 60

ProseLengths = dict[Element, float]


class TokenStats(NamedTuple):
    """A token's equivalence class, and its mean count, text position and prose length across a layout's pages."""

    class_id: int
    repeats: float
    place: float
    prose: float


def extract_article_text(
    page: Page, token_stats: dict[int, TokenStats], layout_prose: float
) -> str:
    """Return the article's blocks, one per line. ``layout_prose`` is the mean prose of the pages in ``token_stats``."""
    template_positions = _find_template_blocks(page, token_stats)
    if layout_prose == sum(
        page.blocks[position].prose for position in template_positions
    ):
        # Nothing varies across the host's pages, so template text cannot be distinguished from content.
        template_positions, token_stats = set(), {}
    prose = _compute_slot_prose(page, token_stats, template_positions)
    for records in (_find_records(page.elements, token_stats, prose), {}):
        signals = _resolve_boilerplate_signals(
            page.elements,
            {e: length for e, length in prose.items() if e not in records},
        )
        content_prose = {
            e: length
            for e, length in prose.items()
            if e not in records and not signals[e]
        }
        # If a page has only a headline besides its records (e.g. a forum thread), retry with the records as content.
        if any(
            length and e.tag not in HEADING_TAGS for e, length in content_prose.items()
        ):
            break
    main = _find_main_container(page.elements, token_stats, content_prose)
    main_subtree = _map_to_outermost_roots({main}, page.elements)
    content_parents = {
        e.parent for e, length in content_prose.items() if length and e in main_subtree
    }

    def is_content_list_item(item: Element) -> bool:
        return (
            item.tag == "li"
            and item.parent.tag in _LIST_TAGS
            and item.parent.parent in content_parents
            and not signals[item]
        )

    def is_slot(element: Element) -> bool:
        """Treat elements that are mostly links as menus, unless they are headings or clearly part of the article."""
        is_content = (
            element.tag == "p"
            and element.parent is main
            or main.tag == "article"
            and is_content_list_item(element)
        )
        return bool(prose[element]) or element.tag in HEADING_TAGS or is_content

    candidates = [
        i
        for i, block in enumerate(page.blocks)
        if _is_content_candidate(block.element, block.text, signals[block.element])
    ]
    element_at = {i: page.blocks[i].element for i in candidates}
    slots = [
        i for i in candidates if i not in template_positions and is_slot(element_at[i])
    ]
    non_record_slots = [i for i in slots if element_at[i] not in records]
    selected = [i for i in non_record_slots if element_at[i] in main_subtree]
    body_element = max((element_at[i] for i in selected), key=prose.get, default=None)
    body_range = range(
        min(selected, default=0),
        max((i for i in selected if element_at[i] is body_element), default=0),
    )
    record_slots = [
        i
        for i in slots
        if element_at[i] in main_subtree
        and element_at[i] in records
        and not signals[element_at[i]]
    ]
    selected = {
        *selected,
        *(
            i
            for i in record_slots
            if i in body_range or is_content_list_item(records[element_at[i]])
        ),
    }
    for i in reversed(candidates):
        is_label = (
            i in template_positions
            and element_at[i].tag in _LABEL_TAGS
            and page.blocks[i].prose > 0
        )
        if is_label and i > body_range.start and i + 1 in selected:
            selected.add(i)
    if all(element_at[i].tag != "h1" for i in selected):
        first_position = min(selected, default=len(page.blocks))
        selected.update(
            _lead_in(
                {i: element_at[i] for i in non_record_slots if i < first_position},
                main,
                token_stats,
            )
        )
    return "\n".join(page.blocks[i].text for i in sorted(selected))


def _is_content_candidate(
    element: Element, text: str, signal: BoilerplateSignal
) -> bool:
    if signal == BoilerplateSignal.HEADER:
        return element.in_article and (
            element.tag in HEADING_TAGS
            or element.tag == "p"
            and len(text) >= _LEAD_CHARS
        )
    return signal <= BoilerplateSignal.HINT


def _find_template_blocks(page: Page, token_stats: dict[int, TokenStats]) -> set[int]:
    """Return the positions of the blocks that belong to valid equivalence classes."""
    positions_by_class = defaultdict(list)
    elements_by_class = defaultdict(set)
    for position, block in enumerate(page.blocks):
        if stats := token_stats.get(block.token):
            positions_by_class[stats.class_id].append(position)
    for element in page.elements:
        if stats := token_stats.get(element.token):
            elements_by_class[stats.class_id].add(element)
    template_positions = set()
    for class_id, positions in positions_by_class.items():
        blocks, class_elements = [
            page.blocks[position] for position in positions
        ], elements_by_class[class_id]
        mean_positions = [
            token_stats[token].place
            for token in dict.fromkeys(block.token for block in blocks)
        ]
        if mean_positions == sorted(mean_positions) and not any(
            class_elements.isdisjoint(block.element.and_ancestors()) for block in blocks
        ):
            template_positions.update(positions)
    return template_positions


def _compute_slot_prose(
    page: Page, token_stats: dict[int, TokenStats], template_positions: set[int]
) -> ProseLengths:
    """Return each element's prose length excluding template text, using the layout mean if known, else this page's."""
    prose = page.own_prose()
    for element in page.elements:
        if element.token in token_stats:
            prose[element] = token_stats[element.token].prose
    for position in template_positions:
        prose[page.blocks[position].element] -= page.blocks[position].prose
    return {element: max(length, 0) for element, length in prose.items()}


def _map_to_outermost_roots(
    roots: set[Element], elements: list[Element]
) -> dict[Element, Element]:
    """Map the ``roots`` and all their descendants to the outermost enclosing root."""
    root_by_element = {}
    for element in elements:
        if root := root_by_element.get(element.parent) or element in roots and element:
            root_by_element[element] = root
    return root_by_element


def _find_records(
    elements: list[Element], token_stats: dict[int, TokenStats], prose: ProseLengths
) -> dict[Element, Element]:
    """Map each element in a record to the record's root. Repeated parts with their own heading count as sections instead."""
    repeated_by_class = defaultdict(list)
    for element in elements:
        if (stats := token_stats.get(element.token)) and stats.repeats > 1:
            repeated_by_class[stats.class_id].append(element)
    record_roots = set()
    for root, *rest in repeated_by_class.values():
        slots = [
            e
            for e in (root, *rest)
            if token_stats[e.token].prose and root in e.and_ancestors()
        ]
        is_section = any(e.tag in _SECTION_HEADING_TAGS and prose[e] for e in slots)
        if root.tag in _RECORD_TAGS and len(slots) > 1 and not is_section:
            record_roots.add(root)
    return _map_to_outermost_roots(record_roots, elements)


def _resolve_boilerplate_signals(
    elements: list[Element], prose: ProseLengths
) -> dict[Element, BoilerplateSignal]:
    """Return the strongest signal on each element or its ancestors, ignoring elements that wrap the main content.

    An element flagged as boilerplate starts a *zone*. A zone holds the main content if its slots have more prose than
    the unflagged part of the page and it has a feature which that part lacks: a landmark or, if the signal comes from
    a layout name, an article, a heading or any text.
    """
    root = elements[0]
    zones = {root: root}
    zone_prose = Counter()
    zone_features = defaultdict(set)
    max_signal = {root: BoilerplateSignal.NONE}
    subtree_prose = subtree_sums(elements, prose)
    for element in elements[1:]:
        max_signal[element] = max(element.cue, max_signal[element.parent])
        zones[element] = (
            zones[element.parent]
            if element.cue in (BoilerplateSignal.NONE, BoilerplateSignal.HEADER)
            else element
        )
    for element, zone in zones.items():
        if subtree_prose[element] and (
            max_signal[element] != BoilerplateSignal.HEADER or element.in_article
        ):
            zone_prose[zone] += prose.get(element, 0)
            if (
                element.tag in _LANDMARK_TAGS
                or element.tag == "article"
                and element.count == 1
            ):
                zone_features[zone].add(element.tag)
            if prose.get(element):
                zone_features[zone].add(
                    "heading" if element.tag in HEADING_TAGS else "text"
                )
    content_zone = root
    for zone in (e for e in elements[1:] if zones[e] is e):
        zone_features[zone] = (
            zone_features[zone] | zone_features[zones[zone.parent]]
        ) - zone_features[root]
        if zone_prose[zone] > zone_prose[content_zone] and (
            zone_features[zone] & _LANDMARK_TAGS
            if max_signal[zone] == BoilerplateSignal.SURE
            else zone_features[zone]
        ):
            content_zone = zone
    wrappers = {zones[e] for e in content_zone.and_ancestors()}
    signals = {root: BoilerplateSignal.NONE}
    for element in elements[1:]:
        signals[element] = (
            BoilerplateSignal.NONE
            if element in wrappers
            else max(element.cue, signals[element.parent])
        )
    return signals


def _find_main_container(
    elements: list[Element], token_stats: dict[int, TokenStats], prose: ProseLengths
) -> Element:
    """Return the ``<article>`` with the most prose, provided it holds at least a fifth of the total.

    Otherwise use the innermost non-repeating container with more than half of the prose. If that is nested in an
    element whose name suggests an article, it is only part of the article, so return the nearest such ancestor.
    """
    subtree_prose = subtree_sums(elements, prose)
    root = elements[0]
    total = subtree_prose[elements[0]]
    if articles := [
        e for e in elements if e.tag == "article" and 5 * subtree_prose[e] >= total
    ]:
        return max(articles, key=subtree_prose.get)
    candidates = (
        e
        for e in reversed(elements)
        if e.tag in CONTAINER_TAGS and 2 * subtree_prose[e] > total
    )
    non_repeating = (
        e
        for e in candidates
        if (token_stats[e.token].repeats if e.token in token_stats else e.count) == 1
    )
    main = next(non_repeating, root)
    return next((e for e in main.and_ancestors() if e.is_article), main)


def _lead_in(
    preceding_slots: dict[int, Element],
    main: Element,
    token_stats: dict[int, TokenStats],
) -> list[int]:
    """Return the positions of the headline before the main container and of the container's sibling paragraphs after it.

    Without a template, a headline whose only common ancestor with the container is the root may be the site name.
    """
    parent = main.parent
    for start, title in reversed(preceding_slots.items()):
        if title.tag == "h1" and (
            title.token in token_stats
            or (parent.parent and parent in title.and_ancestors())
        ):
            sibling_paragraphs = [
                i
                for i, element in preceding_slots.items()
                if element.tag == "p" and element.parent is parent
            ]
            return [start, *(i for i in sibling_paragraphs if i > start)]
    return []
