"""A small hand-written log whose analysis results were worked out by hand.

Every value is made up for the tests.  Field 1 carries the row number so the
expectations can point at rows.
"""

GOLDEN_LINES = [
    's^01^100^t^<d><nv n="Duration" v="500"/><nv n="ChannelNumber" v="7"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^A',
    's^02^100^t^<d><nv n="Duration" v="450"/><nv n="ChannelNumber" v="007"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^A',
    's^03^100^t^<d><nv n="ChannelType" v="VodMediaChannel"/><nv n="ChannelNumber" v="9"/><nv n="Duration" v="900"/></d>^B^extra',
    's^04^100^t^<d><nv n="Duration" v="9999"/><nv n="Duration" v="300"/><nv n="ChannelNumber" v="11"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^C',
    's^05^100^t^<d><nv n="Duration" v="200"/><nv n="ChannelType" v="LiveTVMediaChannel"/><nv n="ChannelType" v=""/></d>^D',
    's^06^100^t^<d><nv n="Duration" v="100"/><nv n="ChannelNumber" v="13"/></d>^E',
    's^07^100^t^<d><nv n="Duration" v="100"/><nv n="ChannelNumber" v="2"/></d>^F',
    's^08^100^t^<d><nv n="Duration" v="8000"/><nv n="Duration"/><nv n="ChannelNumber" v="15"/></d>^G',
    's^09^101^t^<d><nv n="PowerState" v="ON"/></d>^A',
    's^10^101^t^<d><nv n="PowerState" v="ON"/></d>^A',
    's^11^101^t^<d><nv n="PowerState" v="OFF"/></d>^A',
    's^12^101^t^<d><nv n="PowerState" v="OFF"/></d>^B',
    's^13^101^t^<d><nv n="PowerState" v="On"/></d>^C',
    's^14^101^t^<d><nv n="PowerState" v=" ON "/></d>^D',
    's^15^102^t^<d><nv n="OfferId" v="o1"/><nv n="Price" v="4.99"/></d>^A',
    's^16^113^t^<d><nv n="OfferId" v="o1"/><nv n="Price" v="12.5"/></d>^B',
    's^17^102^t^<d><nv n="OfferId" v="o2"/><nv n="Price" v="3"/><nv n="Price" v=""/></d>^A',
    's^18^113^t^<d><nv n="OfferId" v="o3"/><nv n="Price" v=""/></d>^C',
    's^19^102^t^<d><nv n="Price" v="1.25"/></d>',
    's^20^118^t^<d><nv n="ProgramId" v="p1"/><nv n="DurationSecs" v="1800"/><nv n="Frequency" v="Once"/></d>^A',
    's^21^118^t^<d><nv n="ProgramId" v="p1"/><nv n="DurationSecs" v="1800"/><nv n="DurationSecs" v=""/><nv n="Frequency" v="Once"/><nv n="Frequency" v=""/></d>^A',
    's^22^118^t^<d><nv n="ProgramId" v="p2"/><nv n="Frequency" v="Weekly"/></d>^B',
    's^23^115^t^<d><nv n="ProgramId" v="p1"/><nv n="DurationSecs" v="10800"/><nv n="Frequency" v="Once"/></d>^C',
    's^24^115^t^n/a^D',
    's^25^115^t^<d x="1"><nv n="ProgramId" v="p9"/><nv n="DurationSecs" v="60"/><nv n="Frequency" v="Once"/></d>^E',
    's^26^115^t^<d><nv n="DurationSecs" v="900"/><nv n="Frequency" v="once"/></d>^F',
    's^27^107^t^<d><nv n="ButtonName" v="Play"/></d>^B',
    's^28^107^t^<d><nv n="ButtonName" v="Play"/></d>^A',
    's^29^107^t^<d><nv n="ButtonName" v="Play"/><nv n="ButtonName" v=""/></d>^A',
    's^30^107^t^<d><key n="ButtonName" v="back"/></d>^C',
    's^31^107^t^<d/>^D',
    's^32^0^t^<d><nv n="BadBlocks" v="0"/></d>^A',
    's^33^0^t^<d><nv n="BadBlocks"/></d>^B',
    's^34^0^t^<d><nv n="Note" v="BadBlocks"/></d>^C',
    's^35^0^t^BadBlocks^D',
    's^36^999^t^<d><broken^E',
]

# Expected rows per analysis; True in the second slot means the order is part of the result.
GOLDEN_EXPECTED = {
    "top_devices_by_duration": (True, [("B", 900), ("A", 500), ("C", 300), ("D", 200), ("E", 100)]),
    "top_channels_by_duration": (True, [(9, 900), (7, 500), (11, 300), (0, 200), (2, 100)]),
    "live_tv_events_by_device": (True, [("A", 2), ("C", 1)]),
    "live_tv_device_total": (True, [(2,)]),
    "power_state_events_by_device": (True, [("ON", "A", 2), ("OFF", "A", 1), ("OFF", "B", 1)]),
    "power_state_device_totals": (True, [("ON", 1), ("OFF", 2)]),
    "max_price_by_offer": (True, [("o1", 12.5), ("o2", 3.0), ("", 1.25), ("o3", 0.0)]),
    "duration_extremes": (True, [(1800, 0)]),
    "junk_records": (False, [(32, GOLDEN_LINES[31]), (33, GOLDEN_LINES[32])]),
    "junk_record_total": (True, [(2,)]),
    "devices_by_button": (True, [("back", ["C"]), ("Play", ["A", "A", "B"]), ("", ["D"])]),
    "button_press_counts": (False, [("back", "C", 1), ("Play", "A", 2), ("Play", "B", 1), ("", "D", 1)]),
    "durations_by_program": (False, [("", [900]), ("p1", [1800, 1800, 10800]), ("p2", [0])]),
    "program_duration_counts": (False, [("", 900, 1), ("p1", 1800, 2), ("p1", 10800, 1), ("p2", 0, 1)]),
    "once_events_by_device": (True, [("A", 2), ("C", 1)]),
    "once_device_total": (True, [(2,)]),
}
