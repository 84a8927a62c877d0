"""Table paths under an output root.

Jobs overwrite only these tables. The root itself and any other contents are left untouched.
"""


class OutputLayout:
    def __init__(self, root: str):
        self.root = root = str(root).rstrip("/")

        self.raw_csv = f"{root}/raw_csv"
        self.raw = f"{root}/raw"
        self.raw_from_dumps = f"{root}/raw_from_dumps"
        self.cleaned = f"{root}/cleaned"
        self.curated = f"{root}/curated"
        self.cleaned_lenient = f"{root}/cleaned_lenient"
        self.curated_lenient = f"{root}/curated_lenient"
        self.features = f"{root}/features"
        self.dashboard = f"{root}/dashboard"

        self.file_check = f"{root}/file_check"
        self.refused_files = f"{root}/quarantine/files"
        self.bad_records = f"{root}/quarantine/records"
        self.rejected_incidents = f"{root}/quarantine/incidents"

        self.model = f"{root}/model"
        self.predictions = f"{root}/predictions"
        self.split = f"{root}/evaluation/split"
        self.metrics = f"{root}/evaluation/metrics"
        self.class_report = f"{root}/evaluation/class_report"
        self.importances = f"{root}/evaluation/feature_importance"
        self.scored_deliveries = f"{root}/scored_deliveries"

        self.models = f"{root}/models"
        self.calibration = f"{root}/calibration/mapping"
        self.calibrated = f"{root}/calibration/predictions"

        self.cities = f"{root}/cities"
        self.dropped_from_cities = f"{root}/quarantine/cities"
        self.unknown_codes = f"{root}/quarantine/offence_codes"

        self.history = f"{root}/history"
        self.store = f"{root}/store"
        self.live_risk = f"{root}/live_risk"
        self.stage_records = f"{root}/_stages"
