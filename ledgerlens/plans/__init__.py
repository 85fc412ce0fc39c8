"""Jobs: validated reads, reports and writes composed into runnable units."""
