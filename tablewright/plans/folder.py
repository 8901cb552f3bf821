"""Projects that are kept as a folder of SQL files with a ``project.toml``.

Each file in ``models/``, ``snapshots/`` and ``tests/`` is a node named after it. The TOML file
holds ``[inputs]``, ``[hooks]``, the ``[sources.<name>]`` and ``[seeds.<name>]``, and the settings
of the other nodes under ``[models.<name>]`` and so on. Settings have the names of the Python
arguments that they stand for. A hook is SQL text, or a table whose ``kind`` is ``update``,
``delete`` or ``insert``.
"""

import tomllib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import fields
from pathlib import Path
from string import Template

from tablewright.errors import ConfigError
from tablewright.operators.checks import Thresholds
from tablewright.operators.hooks import Delete, Hook, Hooks, Insert, Update
from tablewright.operators.strategies import create_strategy
from tablewright.plans import nodes
from tablewright.plans.project import Project
from tablewright.sources import CsvDialect, FileSource, PathColumn, SourceColumn
from tablewright.warehouse import TableConfig

_STRATEGY_SETTINGS = ("unique_key", "predicates", "partitions", "order_by", "staging")
_HOOK_STEPS = {"update": Update, "delete": Delete, "insert": Insert}
_GENERIC_TESTS = ("not_null", "unique", "accepted_values", "relationships", "fresh")


def load_project(
    folder: str | Path, variables: Mapping[str, str] | None = None
) -> Project:
    """Load a project folder, substituting ``variables`` for ``$name`` placeholders in its TOML."""
    folder = Path(folder)
    try:
        template = Template((folder / "project.toml").read_text("utf-8"))
        settings = tomllib.loads(template.safe_substitute(variables or {}))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read the project in {folder}: {error}") from error
    if unknown_sections := settings.keys() - {"inputs", "hooks", *_SECTION_PARSERS}:
        raise ConfigError(
            f"unknown sections in project.toml: {', '.join(sorted(unknown_sections))}"
        )

    project_nodes = []
    for section, parse_node in _SECTION_PARSERS.items():
        node_configs = settings.get(section, {})
        for path in sorted((folder / section).glob("*.sql")):
            node_configs.setdefault(path.stem, {})["query"] = path.read_text("utf-8")
        for name, options in node_configs.items():
            try:
                options["hooks"] = _parse_hooks(options.get("hooks", {}))
                project_nodes.append(parse_node(name, options))
            except TypeError as error:
                raise ConfigError(f"{section}.{name}: {error}") from error
    return Project(
        project_nodes, settings.get("inputs"), _parse_hooks(settings.get("hooks", {}))
    )


def _parse_hooks(config: Mapping[str, list]) -> Hooks:
    def parse_hook(entry: str | dict) -> Hook:
        return (
            entry if isinstance(entry, str) else _HOOK_STEPS[entry.pop("kind")](**entry)
        )

    try:
        return Hooks(
            **{
                phase: list(map(parse_hook, entries))
                for phase, entries in config.items()
            }
        )
    except (KeyError, TypeError) as error:
        raise ConfigError(
            f"a hook is SQL or has a kind of {list(_HOOK_STEPS)}: {error}"
        ) from error


def _take(options: dict, names: Iterable[str]) -> dict:
    return {name: options.pop(name) for name in names if name in options}


def _take_fields(options: dict, dataclass_type: type) -> dict:
    return _take(options, [field.name for field in fields(dataclass_type)])


def _parse_table_config(options: dict) -> TableConfig:
    return TableConfig.from_dict(_take_fields(options, TableConfig))


def _parse_file_source(options: dict) -> FileSource:
    kwargs = _take_fields(options, FileSource)
    kwargs["dialect"] = CsvDialect(**kwargs.get("dialect", {}))
    kwargs["path_columns"] = [
        PathColumn(**entry) for entry in kwargs.get("path_columns", ())
    ]
    if isinstance(kwargs.get("columns"), list):
        kwargs["columns"] = [SourceColumn(**entry) for entry in kwargs["columns"]]
    return FileSource(**kwargs)


def _source(name: str, options: dict) -> nodes.Node:
    source = _parse_file_source(options)
    if options.pop("copy", False):
        node_options = _take(options, ["hooks", "new_files"])
        config = _parse_table_config(options)
        return nodes.CopiedSource(
            name, source, {**options, "config": config}, **node_options
        )
    return nodes.ExternalSource(name, source, **options)


def _parse_seed(name: str, options: dict) -> nodes.Node:
    source = _parse_file_source(options)
    config = _parse_table_config(options)
    return nodes.Seed(name, source, config=config, **options)


def _parse_model(name: str, options: dict) -> nodes.Node:
    match options.pop("materialized", "view"):
        case "view":
            return nodes.ViewModel(name, **options)
        case "ephemeral":
            return nodes.Ephemeral(name, **options)
        case "table":
            return nodes.TableModel(
                name, config=_parse_table_config(options), **options
            )
        case "incremental":
            strategy_name = options.pop("strategy", "append")
            strategy = create_strategy(
                strategy_name, **_take(options, _STRATEGY_SETTINGS)
            )
            config = _parse_table_config(options)
            return nodes.IncrementalModel(
                name, strategy=strategy, config=config, **options
            )
        case other:
            raise ConfigError(
                f"{name} is a view, table, incremental or ephemeral, not {other!r}"
            )


def _parse_snapshot(name: str, options: dict) -> nodes.Node:
    return nodes.SnapshotModel(name, config=_parse_table_config(options), **options)


def _parse_test(name: str, options: dict) -> nodes.Node:
    options["thresholds"] = Thresholds(**_take_fields(options, Thresholds))
    kind = options.pop("kind", None)
    if kind is None:
        return nodes.DataTest(name, **options)
    if kind not in _GENERIC_TESTS:
        raise ConfigError(f"the kind of test {name} must be one of {_GENERIC_TESTS}")
    return getattr(nodes.DataTest, kind)(name=name, **options)


_SECTION_PARSERS: dict[str, Callable[[str, dict], nodes.Node]] = {
    "sources": _source,
    "seeds": _parse_seed,
    "models": _parse_model,
    "snapshots": _parse_snapshot,
    "tests": _parse_test,
}
