"""Sources and sinks: landed pages, warehouse tables, quarantine, raw landing."""
