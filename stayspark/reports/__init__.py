"""Revenue, occupancy, demand, guest and cash reports. Currencies are never converted."""
