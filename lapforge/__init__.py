"""lapforge: motor-racing results analytics as Spark DataFrame jobs.

Season, career, lap, qualifying, championship, grand-slam and cross-era
measures for every driver and season at once, built from the tables of a
public-style results database (races, drivers, constructors, status codes,
results, sprint results, qualifying, lap times, pit stops, standings).
"""

__version__ = "0.1.0"
