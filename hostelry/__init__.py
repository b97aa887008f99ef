"""hostelry: hotel booking data jobs on Spark.

Guests, room categories, rooms, stays, services and service requests are validated,
loaded, priced, checked for double bookings and reported on as DataFrame jobs.
"""

__version__ = "0.1.0"
