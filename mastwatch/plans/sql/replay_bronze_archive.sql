-- Nothing is lost in the archive, so the rebuilt KPIs are those of the original messages.
$tower_kpi
