"""GTFS-Realtime message classes, declared at run time from the public feed specification.

Only the messages the pipeline reads are declared: feed header, entities, trip updates with their
stop time updates, and vehicle positions (so that their required fields are checked). Alerts are
left undeclared and are skipped as unknown fields, as any protobuf reader does.
"""

from __future__ import annotations

from functools import lru_cache

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_F = descriptor_pb2.FieldDescriptorProto

# Field layout of the GTFS-Realtime 2.0 specification (gtfs-realtime.proto, proto2):
# (message, field name, number, label, type, type name or None).
_FIELDS = [
    ("FeedMessage", "header", 1, "required", "message", "FeedHeader"),
    ("FeedMessage", "entity", 2, "repeated", "message", "FeedEntity"),
    ("FeedHeader", "gtfs_realtime_version", 1, "required", "string", None),
    ("FeedHeader", "incrementality", 2, "optional", "enum", "Incrementality"),
    ("FeedHeader", "timestamp", 3, "optional", "uint64", None),
    ("FeedEntity", "id", 1, "required", "string", None),
    ("FeedEntity", "is_deleted", 2, "optional", "bool", None),
    ("FeedEntity", "trip_update", 3, "optional", "message", "TripUpdate"),
    ("FeedEntity", "vehicle", 4, "optional", "message", "VehiclePosition"),
    ("TripUpdate", "trip", 1, "required", "message", "TripDescriptor"),
    ("TripUpdate", "stop_time_update", 2, "repeated", "message", "StopTimeUpdate"),
    ("TripUpdate", "vehicle", 3, "optional", "message", "VehicleDescriptor"),
    ("TripUpdate", "timestamp", 4, "optional", "uint64", None),
    ("TripUpdate", "delay", 5, "optional", "int32", None),
    ("StopTimeEvent", "delay", 1, "optional", "int32", None),
    ("StopTimeEvent", "time", 2, "optional", "int64", None),
    ("StopTimeEvent", "uncertainty", 3, "optional", "int32", None),
    ("StopTimeUpdate", "stop_sequence", 1, "optional", "uint32", None),
    ("StopTimeUpdate", "arrival", 2, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "departure", 3, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "stop_id", 4, "optional", "string", None),
    ("StopTimeUpdate", "schedule_relationship", 5, "optional", "enum", "StopRelationship"),
    ("TripDescriptor", "trip_id", 1, "optional", "string", None),
    ("TripDescriptor", "start_time", 2, "optional", "string", None),
    ("TripDescriptor", "start_date", 3, "optional", "string", None),
    ("TripDescriptor", "schedule_relationship", 4, "optional", "enum", "TripRelationship"),
    ("TripDescriptor", "route_id", 5, "optional", "string", None),
    ("TripDescriptor", "direction_id", 6, "optional", "uint32", None),
    ("VehicleDescriptor", "id", 1, "optional", "string", None),
    ("VehicleDescriptor", "label", 2, "optional", "string", None),
    ("VehicleDescriptor", "license_plate", 3, "optional", "string", None),
    ("VehiclePosition", "trip", 1, "optional", "message", "TripDescriptor"),
    ("VehiclePosition", "position", 2, "optional", "message", "Position"),
    ("VehiclePosition", "current_stop_sequence", 3, "optional", "uint32", None),
    ("VehiclePosition", "timestamp", 5, "optional", "uint64", None),
    ("VehiclePosition", "stop_id", 7, "optional", "string", None),
    ("VehiclePosition", "vehicle", 8, "optional", "message", "VehicleDescriptor"),
    ("Position", "latitude", 1, "required", "float", None),
    ("Position", "longitude", 2, "required", "float", None),
    ("Position", "bearing", 3, "optional", "float", None),
    ("Position", "odometer", 4, "optional", "double", None),
    ("Position", "speed", 5, "optional", "float", None),
]

# Enum values of the specification: name -> number.
INCREMENTALITY = {"FULL_DATASET": 0, "DIFFERENTIAL": 1}
STOP_RELATIONSHIP = {"SCHEDULED": 0, "SKIPPED": 1, "NO_DATA": 2}
TRIP_RELATIONSHIP = {"SCHEDULED": 0, "ADDED": 1, "UNSCHEDULED": 2, "CANCELED": 3, "REPLACEMENT": 5}

_ENUMS = {
    "Incrementality": INCREMENTALITY,
    "StopRelationship": STOP_RELATIONSHIP,
    "TripRelationship": TRIP_RELATIONSHIP,
}

_PACKAGE = "tramclock.gtfs_rt"
_LABELS = {"optional": _F.LABEL_OPTIONAL, "required": _F.LABEL_REQUIRED, "repeated": _F.LABEL_REPEATED}
_TYPES = {
    "message": _F.TYPE_MESSAGE, "enum": _F.TYPE_ENUM, "string": _F.TYPE_STRING, "bool": _F.TYPE_BOOL,
    "int32": _F.TYPE_INT32, "int64": _F.TYPE_INT64, "uint32": _F.TYPE_UINT32,
    "uint64": _F.TYPE_UINT64, "float": _F.TYPE_FLOAT, "double": _F.TYPE_DOUBLE,
}


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fdp = descriptor_pb2.FileDescriptorProto(name="tramclock_gtfs_rt.proto", package=_PACKAGE, syntax="proto2")
    for enum_name, values in _ENUMS.items():
        enum = fdp.enum_type.add(name=enum_name)
        for value_name, number in values.items():
            # Enum value names share the file scope in proto2, so prefix them with their enum.
            enum.value.add(name=f"{enum_name}_{value_name}", number=number)
    messages: dict[str, descriptor_pb2.DescriptorProto] = {}
    for msg, field, number, label, ftype, type_name in _FIELDS:
        if msg not in messages:
            messages[msg] = fdp.message_type.add(name=msg)
        fd = messages[msg].field.add(name=field, number=number, label=_LABELS[label], type=_TYPES[ftype])
        if type_name:
            fd.type_name = f".{_PACKAGE}.{type_name}"
    return fdp


@lru_cache(maxsize=1)
def message_classes() -> dict[str, type]:
    """Message classes by name, built once per Python worker."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    names = {m for m, *_ in _FIELDS}
    return {n: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{n}")) for n in names}


def enum_name(enum: str, number: int | None) -> str | None:
    """Specification name of an enum number, or the number as text when it is not in the specification."""
    if number is None:
        return None
    for name, value in _ENUMS[enum].items():
        if value == number:
            return name
    return str(number)
