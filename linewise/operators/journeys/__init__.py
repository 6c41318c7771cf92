"""Timetable-based journey planning, using the trains a traveller can catch on the requested date.

The timetable is partitioned into cells like any other graph. Each requested date is a layer, so within
a cell a search reads only the trips relevant to its date.
"""
