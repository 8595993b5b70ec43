"""Round-trip YAML editing that preserves the comments and formatting of unchanged content."""

import re
import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle

try:
    import yaml
except ImportError:
    yaml = None

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel that marks a list item for removal in the target data.
REMOVED = Ellipsis

# A text edit: (start offset, end offset, replacement).
Splice = tuple[int, int, str]

# Far deeper than any real document, but low enough to avoid a stack overflow in the parser or editor.
MAX_DEPTH = 200

# Patterns for the non-string plain scalars of the YAML 1.2 core schema, plus the merge key.
_NON_STRING_PATTERNS = {
    "null": r"~|null|Null|NULL|",
    "bool": r"true|True|TRUE|false|False|FALSE",
    "int": r"[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+",
    "float": r"[-+]?(\.[0-9]+|[0-9]+(\.[0-9]*)?)([eE][-+]?[0-9]+)?|[-+]?\.(inf|Inf|INF)|\.(nan|NaN|NAN)",
    "merge": r"<<",
}
_NON_STRING_FIRST_CHARS = ["", *"~nNtTfF+-.0123456789<"]


class YamlParseError(ValueError):
    """The text is invalid YAML, contains multiple documents, or is nested deeper than ``MAX_DEPTH``."""


def _build_loader_and_dumper() -> tuple[type, type]:
    """Build a YAML 1.2 loader (``no`` and ``ON`` are strings) and a dumper whose output parses the same in 1.1."""

    class Loader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        yaml_implicit_resolvers = {}
        depth = 0

        def descend_resolver(self, parent: Any, index: Any) -> None:
            self.depth += 1
            if self.depth > MAX_DEPTH:
                raise YamlParseError(f"nested over {MAX_DEPTH} deep")

        def ascend_resolver(self) -> None:
            self.depth -= 1

    class Dumper(getattr(yaml, "CSafeDumper", yaml.SafeDumper)):
        pass

    def construct_int(loader: Loader, node: Any) -> int:
        digits = loader.construct_scalar(node)
        return int(digits, 0 if digits.startswith(("0o", "0x")) else 10)

    Loader.add_constructor("tag:yaml.org,2002:int", construct_int)
    for cls in Loader, Dumper:
        for tag, pattern in _NON_STRING_PATTERNS.items():
            cls.add_implicit_resolver(
                f"tag:yaml.org,2002:{tag}",
                re.compile(rf"(?:{pattern})\Z"),
                _NON_STRING_FIRST_CHARS,
            )
    return Loader, Dumper


_Loader, _Dumper = _build_loader_and_dumper() if yaml else (None, None)


def load(text: str) -> Any:
    return _parse(text)[1]


class YamlDocument:
    """A YAML document, parsed once for both reading its ``data`` and editing its text."""

    def __init__(self, text: str):
        normalized = text.removeprefix("\ufeff").replace("\r\n", "\n")
        self._plain = normalized + (
            "\n" if normalized and not normalized.endswith("\n") else ""
        )
        self._newline = "\r\n" if "\r\n" in text else "\n"
        self._root, self.data = _parse(self._plain)

    def restate(self, target: Any, *, tidy: bool = False) -> tuple[str, bool]:
        """Return YAML text for ``target`` and whether it was produced by editing the original in place.

        Each edit is validated by parsing the result. If that fails, e.g. for entries shared through
        aliases, the data is serialized from scratch, which preserves values but drops comments.
        """
        expected = _drop_removed(target)
        if _is_editable(self._root, self.data, target):
            edited = _apply_splices(
                self._plain,
                _compute_splices(self._plain, self._root, self.data, target),
            )
        else:
            edited = self._plain + _dump(expected)
        candidates = (_normalize_blank_lines(edited), edited) if tidy else (edited,)
        valid_text = next(
            (candidate for candidate in candidates if _parses_to(candidate, expected)),
            None,
        )
        return (valid_text or _dump(expected)).replace(
            "\n", self._newline
        ), valid_text is not None


def _parse(text: str) -> tuple[Any, Any]:
    """Parse YAML text into its node tree (with source positions) and its data."""
    if _Loader is None:
        raise ImportError("catalog documents need the PyYAML package")
    try:
        loader = _Loader(text)
        root = loader.get_single_node()
        return root, root and loader.construct_document(root)
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        AttributeError,
        RecursionError,
    ) as error:
        raise YamlParseError(str(error)) from error


def _parses_to(text: str, expected: Any) -> bool:
    try:
        return load(text) == expected
    except YamlParseError:
        return False


def _dump(data: Any, indent: int = 0) -> str:
    text = yaml.dump(
        data, Dumper=_Dumper, sort_keys=False, allow_unicode=True, width=1 << 20
    )
    return re.sub(r"(?m)^(?=.)", " " * indent, text)


def _drop_removed(data: Any) -> Any:
    if isinstance(data, dict):
        return {key: _drop_removed(value) for key, value in data.items()}
    if isinstance(data, list):
        return [_drop_removed(item) for item in data if item is not REMOVED]
    return data


def _is_block(node: Any) -> bool:
    return isinstance(node, yaml.CollectionNode) and not node.flow_style


def _is_editable(node: Any, current: Any, target: Any) -> bool:
    """Return whether the node is a block collection with no duplicate keys and no entries missing from ``target``."""
    if (
        not _is_block(node)
        or type(current) is not type(target)
        or len(current) != len(node.value)
    ):
        return False
    return (
        current.keys() <= target.keys()
        if isinstance(current, dict)
        else len(current) <= len(target)
    )


def _find_next_line_offset(text: str, node: Any) -> int:
    """Return the offset of the line after the node's last value, before any following comments or blank lines."""
    while _is_block(node):
        node = (
            node.value[-1][1] if isinstance(node, yaml.MappingNode) else node.value[-1]
        )
    end = node.end_mark.index
    while text[end - 1] in " \n":
        end -= 1
    return text.index("\n", end) + 1


def _compute_splices(
    text: str, node: Any, current: Any, target: Any
) -> Iterator[Splice]:
    """Yield the edits, in document order, that turn a block mapping or list into ``target``."""
    is_mapping = isinstance(node, yaml.MappingNode)
    if is_mapping:
        entries = [
            (key, key_node.start_mark.index, value)
            for key, (key_node, value) in zip(current, node.value)
        ]
        added = {key: value for key, value in target.items() if key not in current}
    else:
        entries = [
            (index, text.rfind("-", 0, item.start_mark.index), item)
            for index, item in enumerate(node.value)
        ]
        added = target[len(current) :]
    indent = 0
    for key, start, child in entries:
        indent = start - text.rfind("\n", 0, start) - 1
        old_value, new_value = current[key], target[key]
        if new_value is REMOVED:
            yield start - indent, _find_next_line_offset(text, child), ""
        elif new_value == old_value:
            continue
        elif _is_editable(child, old_value, new_value):
            yield from _compute_splices(text, child, old_value, new_value)
        else:
            entry = _drop_removed({key: new_value} if is_mapping else [new_value])
            inline_comment = text[
                child.end_mark.index : _find_next_line_offset(text, child)
            ].strip()
            first_line, rest = _dump(entry, indent)[indent:].split("\n", 1)
            yield start, _find_next_line_offset(
                text, child
            ), f"{first_line}  {inline_comment}".rstrip() + f"\n{rest}"
    if added:
        end = _find_next_line_offset(text, node)
        yield end, end, _dump(added, indent)


def _apply_splices(text: str, splices: Iterator[Splice]) -> str:
    parts, offset = [], 0
    for start, end, replacement in splices:
        parts += text[offset:start], replacement
        offset = end
    return "".join(parts) + text[offset:]


def _normalize_blank_lines(text: str) -> str:
    """Collapse repeated blank lines, remove any above ``meta``, and add one between a policy tag and the next entry."""
    text = re.sub(r"\n(?:[ \t]*\n)+", "\n\n", text)
    text = re.sub(r"\n(?=\n +meta:)", "", text)
    return re.sub(r"(?m)^ +policy_tags:(?: *\n)?.*\n(?= *- name:)", r"\g<0>\n", text)
